SELECT flight_id, client_id, seat_number, changed_at
FROM attribute_versions
WHERE attribute_name = 'seat_number' AND age = 1
