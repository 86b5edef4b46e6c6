WITH foreign_keys (entity, column_name, parent) AS (
    VALUES ('Flight', 'departure_iata_code', 'Airport'), ('Flight', 'arrival_iata_code', 'Airport'),
           ('Flight', 'aircraft_id', 'Aircraft'), ('Booking', 'flight_id', 'Flight'), ('Booking', 'client_id', 'Client')
), links AS (
    SELECT entity, entity_key, column_name, to_json(k) ->> column_name AS parent_key, parent
    FROM created_keys k JOIN foreign_keys USING (entity)
    WHERE is_live
)
SELECT links.* EXCLUDE (parent), if(p.entity IS NULL, 'NEVER_PRESENT', 'DELETED') AS parent_status
FROM links LEFT JOIN created_keys p ON p.entity = parent AND p.entity_key = parent_key
WHERE p.is_live IS NOT TRUE
