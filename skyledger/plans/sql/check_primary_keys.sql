WITH lives AS (
    SELECT *, count(*) FILTER (op = 'd') OVER (PARTITION BY entity, entity_key ORDER BY log_place) AS life
    FROM decoded_events
)
SELECT topic, partition_no, offset_no, entity_key, first_value(offset_no) OVER w AS holder_offset_no
FROM lives
WHERE op = 'c'
WINDOW w AS (PARTITION BY entity, entity_key, life ORDER BY log_place)
QUALIFY row_number() OVER w > 1
