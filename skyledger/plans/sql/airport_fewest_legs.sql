WITH RECURSIVE routes AS (
    SELECT DISTINCT departure_iata_code AS origin, arrival_iata_code AS destination
    FROM flight
    WHERE id IN (SELECT flight_id FROM available_seats)
), trips AS (
    SELECT origin, destination, 1 AS legs FROM routes
    UNION
    SELECT t.origin, r.destination, legs + 1
    FROM trips t JOIN routes r ON r.origin = t.destination
    WHERE legs < (SELECT count(DISTINCT origin) FROM routes)
)
SELECT origin, destination, min(legs) AS legs FROM trips WHERE origin <> destination GROUP BY ALL
