WITH known AS (
    SELECT flight_id, client_id, seat_number, 'PRESENT' AS status FROM booking
    UNION ALL
    SELECT flight_id, client_id, seat_number, 'DELETED'
    FROM last_changes ANTI JOIN booking USING (flight_id, client_id)
    WHERE entity = 'Booking'
)
SELECT request_id, known.* FROM requests JOIN known USING (flight_id, client_id) WHERE kind = 'booking'
