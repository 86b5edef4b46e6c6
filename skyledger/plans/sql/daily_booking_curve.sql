WITH compared AS (
    SELECT flight_id, (changed_at AT TIME ZONE 'UTC')::DATE AS change_date, op,
           lag(op, 1, 'd') OVER (PARTITION BY entity_key ORDER BY log_place) AS previous_op
    FROM captured_changes
    WHERE entity = 'Booking'
), daily AS (
    SELECT flight_id, change_date,
           count(*) FILTER (op <> 'd' AND previous_op = 'd') AS opened,
           count(*) FILTER (op = 'd' AND previous_op <> 'd') AS closed
    FROM compared
    GROUP BY ALL
)
SELECT *, (sum(opened - closed) OVER (PARTITION BY flight_id ORDER BY change_date))::BIGINT AS booked
FROM daily
WHERE opened + closed > 0
