SELECT id, row_number() OVER (PARTITION BY id ORDER BY log_place) AS version, op, changed_at,
       datetime, departure_iata_code, arrival_iata_code, aircraft_id,
       if(id IN (SELECT id FROM flight), 'PRESENT', 'DELETED') AS status
FROM captured_changes
WHERE entity = 'Flight'
