WITH measured AS (
    SELECT *, split_part(entity_key, '#', 1) AS first_id, split_part(entity_key, '#', -1) AS last_id,
           greatest(length(if(entity = 'Airport', entity_key, '')), length(departure_iata_code),
                    length(arrival_iata_code)) > 3
           OR greatest(0, length(name)) > 100
           OR greatest(0, length(brand), length(firstname), length(lastname), length(email), length(state)) > 45
           AS is_long
    FROM event_log_fold WHERE status = 'PRESENT'
), fitting AS (
    SELECT * FROM measured WHERE NOT is_long
), kept_clients AS (
    SELECT min(last_id::BIGINT)::VARCHAR AS entity_key FROM fitting WHERE entity = 'Client' GROUP BY lower(email)
), kept_flights AS (
    SELECT entity_key FROM fitting
    WHERE departure_iata_code IN (SELECT entity_key FROM fitting WHERE entity = 'Airport')
      AND arrival_iata_code IN (SELECT entity_key FROM fitting WHERE entity = 'Airport')
      AND aircraft_id::VARCHAR IN (SELECT entity_key FROM fitting WHERE entity = 'Aircraft')
), attached AS (
    SELECT entity_key, row_number() OVER (PARTITION BY first_id, seat_number ORDER BY try_cast(last_id AS BIGINT)) AS n
    FROM fitting
    WHERE entity = 'Booking' AND first_id IN (SELECT * FROM kept_flights) AND last_id IN (SELECT * FROM kept_clients)
)
SELECT entity, m.entity_key,
       CASE WHEN is_long THEN 'too_long'
            WHEN entity = 'Flight' AND m.entity_key NOT IN (SELECT * FROM kept_flights) THEN 'missing_parent'
            WHEN entity = 'Booking' AND n IS NULL THEN 'missing_parent'
            WHEN n > 1 OR entity = 'Client' AND m.entity_key NOT IN (SELECT * FROM kept_clients) THEN 'taken'
            ELSE 'loaded' END AS outcome,
       name, brand, seats, firstname, lastname, email, datetime, departure_iata_code, arrival_iata_code, aircraft_id,
       seat_number, state
FROM measured m LEFT JOIN attached a ON entity = 'Booking' AND a.entity_key = m.entity_key
