SELECT request_id, aircraft_id, brand, seats FROM requests JOIN aircraft ON id = aircraft_id WHERE kind = 'aircraft'
