SELECT entity, entity_key,
       CASE WHEN t.entity IS NULL THEN if(op <> 'd', 'only_in_log', NULL)
            WHEN op IS NULL OR op = 'd' THEN 'only_in_table'
            ELSE 'different' END AS drift,
       CASE WHEN drift = 'different' THEN concat_ws(',',
           if(t.name <> c.name, 'name', NULL),
           if(t.brand <> c.brand, 'brand', NULL),
           if(t.seats <> c.seats, 'seats', NULL),
           if(t.firstname <> c.firstname, 'firstname', NULL),
           if(t.lastname <> c.lastname, 'lastname', NULL),
           if(t.email <> c.email, 'email', NULL),
           if(t.datetime <> c.datetime, 'datetime', NULL),
           if(t.departure_iata_code <> c.departure_iata_code, 'departure_iata_code', NULL),
           if(t.arrival_iata_code <> c.arrival_iata_code, 'arrival_iata_code', NULL),
           if(t.aircraft_id <> c.aircraft_id, 'aircraft_id', NULL),
           if(t.seat_number <> c.seat_number, 'seat_number', NULL),
           if(t.state <> c.state, 'state', NULL)) END AS differing_columns,
       offset_no AS last_offset_no
FROM database_rows t FULL JOIN last_changes c USING (entity, entity_key)
WHERE drift <> 'different' OR differing_columns <> ''
