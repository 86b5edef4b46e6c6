SELECT client_id, flight_id, f.* EXCLUDE (id) FROM booking JOIN flight f ON f.id = flight_id
