SELECT entity, entity_key, name, brand, seats, firstname, lastname, email,
       datetime, departure_iata_code, arrival_iata_code, aircraft_id, seat_number, state
FROM last_changes
WHERE op <> 'd'
