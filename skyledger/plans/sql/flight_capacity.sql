SELECT f.id AS flight_id, seats FROM flight f JOIN aircraft a ON a.id = aircraft_id
