SELECT * EXCLUDE (iata_code, id, flight_id, client_id) FROM database_rows
