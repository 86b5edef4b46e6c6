WITH present AS (
    SELECT flight_id, seat_number, client_id, firstname, lastname, email, 'PRESENT' AS status
    FROM booking JOIN client ON id = client_id
    QUALIFY client_id = min(client_id) OVER (PARTITION BY flight_id, seat_number)
), last_seen AS (
    SELECT flight_id, seat_number, client_id
    FROM captured_changes ANTI JOIN present USING (flight_id, seat_number)
    WHERE entity = 'Booking'
    QUALIFY row_number() OVER (PARTITION BY flight_id, seat_number ORDER BY changed_at DESC, log_place DESC) = 1
), holders AS (
    SELECT * FROM present
    UNION ALL
    SELECT s.*, firstname, lastname, email, 'DELETED'
    FROM last_seen s JOIN last_changes c ON c.entity = 'Client' AND c.id = s.client_id
)
SELECT request_id, holders.* FROM requests JOIN holders USING (flight_id, seat_number) WHERE kind = 'seat'
