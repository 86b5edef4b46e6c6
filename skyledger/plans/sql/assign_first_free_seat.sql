WITH screened AS (
    SELECT request_id, flight_id, client_id,
           CASE WHEN seats IS NULL OR c.id IS NULL THEN 'unknown'
                WHEN b.state IS NOT NULL THEN 'already_booked'
                WHEN request_id > min(request_id) OVER (PARTITION BY flight_id, client_id) THEN 'repeated'
           END AS refusal
    FROM requests
    LEFT JOIN flight_capacity USING (flight_id)
    LEFT JOIN booking b USING (flight_id, client_id)
    LEFT JOIN client c ON c.id = client_id
    WHERE kind = 'free_seat'
), queued AS (
    SELECT *, if(refusal IS NULL, row_number() OVER (PARTITION BY flight_id, refusal ORDER BY request_id), 0) AS place
    FROM screened
), offers AS (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY seat_number) AS place, 'pending' AS state
    FROM available_seats
)
SELECT request_id, flight_id, client_id, coalesce(refusal, if(state IS NULL, 'full', 'assigned')) AS outcome,
       seat_number, state
FROM queued LEFT JOIN offers USING (flight_id, place)
