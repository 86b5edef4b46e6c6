-- The rows of all five tables.
SELECT 'Airport' AS entity, iata_code AS entity_key, * FROM airport
UNION ALL BY NAME SELECT 'Aircraft' AS entity, id::VARCHAR AS entity_key, * FROM aircraft
UNION ALL BY NAME SELECT 'Client' AS entity, id::VARCHAR AS entity_key, * FROM client
UNION ALL BY NAME SELECT 'Flight' AS entity, id::VARCHAR AS entity_key, * FROM flight
UNION ALL BY NAME SELECT 'Booking' AS entity, flight_id || '#' || client_id AS entity_key, * FROM booking
