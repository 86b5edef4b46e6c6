SELECT flight_id, client_id, row_number() OVER (PARTITION BY entity_key ORDER BY log_place) AS version, op, changed_at,
       c.seat_number, c.state, if(b.state IS NULL, 'DELETED', 'PRESENT') AS status
FROM captured_changes c LEFT JOIN booking b USING (flight_id, client_id)
WHERE entity = 'Booking'
