SELECT flight_id, seat_number,
       row_number() OVER (PARTITION BY flight_id, seat_number ORDER BY changed_at, log_place) AS version,
       client_id, state, op, changed_at
FROM captured_changes
WHERE entity = 'Booking'
