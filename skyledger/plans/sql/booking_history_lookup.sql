SELECT flight_id, client_id, coalesce(version, 0) AS version, op, changed_at, h.seat_number, h.state,
       coalesce(status, if(b.state IS NULL, 'NEVER_PRESENT', 'PRESENT')) AS status
FROM (SELECT DISTINCT flight_id, client_id FROM requests WHERE kind = 'booking')
LEFT JOIN booking_history h USING (flight_id, client_id)
LEFT JOIN booking b USING (flight_id, client_id)
WHERE flight_id IS NOT NULL AND client_id IS NOT NULL
