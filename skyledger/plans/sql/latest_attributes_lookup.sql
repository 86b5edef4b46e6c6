SELECT request_id, kind, c.id, n.firstname, n.lastname, n.email
FROM requests JOIN client c ON c.id = client_id LEFT JOIN newest_client_attributes n ON n.id = c.id
WHERE kind = 'client'
UNION ALL BY NAME
SELECT request_id, kind, id, v.datetime, departure_iata_code, arrival_iata_code, f.aircraft_id
FROM requests r
JOIN flight f ON id = r.flight_id
LEFT JOIN attribute_versions v ON v.flight_id = id AND attribute_name = 'datetime' AND age = 1
WHERE kind = 'flight'
