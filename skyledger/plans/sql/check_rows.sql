WITH commands AS (
    SELECT DISTINCT * FROM command_queue
), needs (command, arguments) AS (
    VALUES ('create_airport', ['iata_code', 'name']),
           ('create_aircraft', ['aircraft_id', 'brand', 'seats']),
           ('create_client', ['client_id', 'firstname', 'lastname', 'email']),
           ('create_flight', ['flight_id', 'datetime', 'departure_iata_code', 'arrival_iata_code', 'aircraft_id']),
           ('create_booking', ['flight_id', 'client_id', 'seat_number', 'state']),
           ('update_client_firstname', ['client_id', 'firstname']),
           ('update_client_lastname', ['client_id', 'lastname']),
           ('update_client_email', ['client_id', 'email']),
           ('update_booking_seat', ['flight_id', 'client_id', 'seat_number']),
           ('update_booking_state', ['flight_id', 'client_id', 'state']),
           ('update_flight_datetime', ['flight_id', 'datetime']),
           ('delete_booking', ['flight_id', 'client_id']),
           ('delete_flight', ['flight_id'])
), given AS (
    SELECT seq, command, to_json(c) AS arguments, unnest(n.arguments) AS column_name
    FROM commands c JOIN needs n USING (command)
)
SELECT seq, 'command' AS column_name, 'unknown_command' AS rule, command FROM commands ANTI JOIN needs USING (command)
UNION ALL
SELECT seq, column_name, 'null_value', command FROM given WHERE (arguments ->> column_name) IS NULL
UNION ALL
SELECT seq, column_name, 'too_long', command FROM given
WHERE length(arguments ->> column_name)
      > CASE WHEN column_name LIKE '%iata_code' THEN 3 WHEN column_name = 'name' THEN 100 ELSE 45 END
UNION ALL
SELECT seq, 'arrival_iata_code', 'same_airports', command FROM commands
WHERE command = 'create_flight' AND departure_iata_code = arrival_iata_code
