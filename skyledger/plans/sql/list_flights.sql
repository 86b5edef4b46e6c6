SELECT id, datetime, departure_iata_code, arrival_iata_code, aircraft_id
FROM last_changes
WHERE entity = 'Flight' AND op <> 'd'
