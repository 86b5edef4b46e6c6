SELECT id, age AS place, v.datetime, departure_iata_code, arrival_iata_code, aircraft_id, changed_at
FROM flight JOIN attribute_versions v ON flight_id = id AND attribute_name = 'datetime'
