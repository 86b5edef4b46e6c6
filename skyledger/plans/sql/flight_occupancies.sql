SELECT flight_id, count(*) AS booked, seats, round(10000 * booked / nullif(seats, 0)) / 10000 AS occupancy
FROM booking JOIN flight_capacity USING (flight_id)
GROUP BY flight_id, seats
