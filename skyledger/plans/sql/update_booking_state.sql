SELECT flight_id, client_id, b.seat_number, coalesce(arg_max(u.state, seq), b.state) AS state, max(seq) AS seq
FROM booking b LEFT JOIN (FROM valid_commands WHERE command = 'update_booking_state') u USING (flight_id, client_id)
GROUP BY flight_id, client_id, b.seat_number, b.state
