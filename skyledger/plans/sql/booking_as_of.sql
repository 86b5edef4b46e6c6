SELECT request_id, r.flight_id, r.client_id, as_of,
       CASE WHEN op IS NULL THEN 'NEVER_PRESENT' WHEN op = 'd' THEN 'DELETED' ELSE 'PRESENT' END AS status,
       c.seat_number, state, changed_at
FROM requests r
LEFT JOIN captured_changes c
       ON c.flight_id = r.flight_id AND c.client_id = r.client_id AND changed_at <= coalesce(as_of, 'infinity')
WHERE kind = 'booking'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY log_place DESC) = 1
