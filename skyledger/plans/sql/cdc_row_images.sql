SELECT topic, partition_no, offset_no, entity, entity_key, op, changed_at, name, brand, seats,
       firstname, lastname, email, datetime, departure_iata_code, arrival_iata_code, aircraft_id, seat_number, state
FROM captured_changes
