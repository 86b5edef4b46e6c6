SELECT 'clients' AS topic, id::VARCHAR AS entity_key, id::VARCHAR AS record_key,
       to_json(struct_pack(firstname, lastname, email, op := 'c'))::VARCHAR AS record_value,
       'c' AS op, firstname, lastname, email
FROM client
UNION ALL BY NAME
SELECT 'flights' AS topic, id::VARCHAR AS entity_key, id::VARCHAR AS record_key,
       to_json({departure: strftime(datetime, '%Y-%m-%dT%H:%M:%S'), op: 'c'})::VARCHAR AS record_value,
       'c' AS op, date_trunc('second', datetime) AS departure
FROM flight
UNION ALL BY NAME
SELECT 'bookings' AS topic, flight_id || '#' || client_id AS entity_key,
       to_json(struct_pack(flight_id, client_id))::VARCHAR AS record_key,
       to_json(struct_pack(seat_number, op := 'c'))::VARCHAR AS record_value, 'c' AS op, seat_number
FROM booking
