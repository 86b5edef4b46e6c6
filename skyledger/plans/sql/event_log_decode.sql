SELECT topic, partition_no, offset_no, record_ts, op, entity_key, name, brand, seats, firstname, lastname, email,
       datetime, departure_iata_code, arrival_iata_code, aircraft_id, seat_number, state
FROM decoded_events
