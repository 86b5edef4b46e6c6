WITH live AS (SELECT * FROM last_changes WHERE op <> 'd')
SELECT b.flight_id, count(*) AS booked, a.seats, round(10000 * booked / nullif(a.seats, 0)) / 10000 AS occupancy
FROM live b
JOIN live f ON f.entity = 'Flight' AND f.id = b.flight_id
JOIN live a ON a.entity = 'Aircraft' AND a.id = f.aircraft_id
GROUP BY b.flight_id, a.seats
