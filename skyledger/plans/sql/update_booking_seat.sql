WITH accepted AS (
    SELECT flight_id, client_id, seat_number, seq
    FROM valid_commands u SEMI JOIN booking USING (flight_id, client_id)
    WHERE command = 'update_booking_seat' AND NOT EXISTS (
        FROM booking other
        WHERE other.flight_id = u.flight_id AND other.seat_number = u.seat_number AND other.client_id <> u.client_id)
    QUALIFY client_id = arg_min(client_id, seq) OVER (PARTITION BY flight_id, seat_number)
)
SELECT flight_id, client_id, coalesce(arg_max(a.seat_number, seq), b.seat_number) AS seat_number, state, max(seq) AS seq
FROM booking b LEFT JOIN accepted a USING (flight_id, client_id)
GROUP BY flight_id, client_id, b.seat_number, state
