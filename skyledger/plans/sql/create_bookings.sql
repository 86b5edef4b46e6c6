WITH keyed AS (
    SELECT flight_id, client_id, seat_number, state, seq
    FROM valid_commands ANTI JOIN booking USING (flight_id, client_id)
    WHERE command = 'create_booking' AND flight_id IN (SELECT id FROM flight) AND client_id IN (SELECT id FROM client)
    QUALIFY seq = min(seq) OVER (PARTITION BY flight_id, client_id)
)
SELECT *, NULL::BIGINT AS seq FROM booking
UNION ALL
SELECT * FROM keyed ANTI JOIN booking USING (flight_id, seat_number)
QUALIFY seq = min(seq) OVER (PARTITION BY flight_id, seat_number)
