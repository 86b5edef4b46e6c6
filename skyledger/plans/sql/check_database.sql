WITH columns AS (
    SELECT entity, unnest(names) AS column_name
    FROM (VALUES ('Airport', ['iata_code', 'name']),
                 ('Aircraft', ['id', 'brand', 'seats']),
                 ('Client', ['id', 'firstname', 'lastname', 'email']),
                 ('Flight', ['id', 'datetime', 'departure_iata_code', 'arrival_iata_code', 'aircraft_id']),
                 ('Booking', ['flight_id', 'client_id', 'seat_number', 'state'])) AS t (entity, names)
), cells AS (
    SELECT entity, column_name, entity_key, document ->> column_name AS value,
           CASE WHEN column_name LIKE '%iata_code' THEN 3 WHEN column_name = 'name' THEN 100
                WHEN column_name IN ('brand', 'firstname', 'lastname', 'email', 'state') THEN 45 END AS width
    FROM columns LEFT JOIN (SELECT entity, entity_key, to_json(r) AS document FROM database_rows r) USING (entity)
)
SELECT entity, column_name, 'null_value' AS rule, count(entity_key) - count(value) AS violations FROM cells GROUP BY ALL
UNION ALL
SELECT entity, column_name, 'too_long', count(*) FILTER (length(value) > width) FROM cells WHERE width > 0 GROUP BY ALL
UNION ALL
SELECT entity, key, 'duplicate_key', count(entity_key)
FROM (VALUES ('Airport', 'iata_code'), ('Aircraft', 'id'), ('Client', 'id'), ('Flight', 'id'),
             ('Booking', 'flight_id,client_id')) AS t (entity, key)
LEFT JOIN (FROM database_rows QUALIFY count(*) OVER (PARTITION BY entity, entity_key) > 1) USING (entity)
GROUP BY ALL
UNION ALL
SELECT 'Client', 'email', 'taken', count(*) FROM (FROM client QUALIFY count(*) OVER (PARTITION BY lower(email)) > 1)
UNION ALL
SELECT 'Booking', 'seat_number', 'taken', count(*)
FROM (FROM booking QUALIFY count(*) OVER (PARTITION BY flight_id, seat_number) > 1)
UNION ALL
SELECT 'Flight', 'arrival_iata_code', 'same_airports', count(*)
FROM flight WHERE departure_iata_code = arrival_iata_code
UNION ALL
SELECT 'Flight', 'departure_iata_code', 'missing_parent', count(*)
FROM flight ANTI JOIN airport ON iata_code = departure_iata_code
UNION ALL
SELECT 'Flight', 'arrival_iata_code', 'missing_parent', count(*)
FROM flight ANTI JOIN airport ON iata_code = arrival_iata_code
UNION ALL
SELECT 'Flight', 'aircraft_id', 'missing_parent', count(*) FROM flight ANTI JOIN aircraft a ON a.id = aircraft_id
UNION ALL
SELECT 'Booking', 'flight_id', 'missing_parent', count(*) FROM booking ANTI JOIN flight ON id = flight_id
UNION ALL
SELECT 'Booking', 'client_id', 'missing_parent', count(*) FROM booking ANTI JOIN client ON id = client_id
