WITH compared AS (
    SELECT *, lag(op) OVER w AS previous_op, lag(new_row) OVER w AS previous_row,
           lag(offset_no) OVER w AS previous_offset_no,
           CASE entity WHEN 'Airport' THEN ['iata_code', 'name']
                       WHEN 'Aircraft' THEN ['id', 'brand', 'seats']
                       WHEN 'Client' THEN ['id', 'firstname', 'lastname', 'email']
                       WHEN 'Flight' THEN ['id', 'datetime', 'departure_iata_code', 'arrival_iata_code', 'aircraft_id']
                       ELSE ['flight_id', 'client_id', 'seat_number', 'state'] END AS fields
    FROM captured_changes
    WINDOW w AS (PARTITION BY entity, entity_key ORDER BY log_place)
)
SELECT topic, partition_no, offset_no, entity, entity_key, op,
       CASE WHEN op <> 'c' AND previous_op IS NULL THEN 'no_create'
            WHEN op = 'c' AND previous_op IN ('c', 'u') THEN 'already_live'
            WHEN op <> 'c' AND previous_op = 'd' THEN 'after_delete'
            WHEN op <> 'c' AND [old_row ->> f FOR f IN fields] <> [previous_row ->> f FOR f IN fields]
                THEN 'before_mismatch' END AS problem,
       previous_offset_no
FROM compared
WHERE problem IS NOT NULL
