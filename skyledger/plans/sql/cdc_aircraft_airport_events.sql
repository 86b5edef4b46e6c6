SELECT topic, partition_no, offset_no, entity, op, changed_at,
       CASE WHEN entity = 'Aircraft' THEN (old_row ->> 'id')::BIGINT END AS before_id,
       CASE WHEN entity = 'Aircraft' THEN old_row ->> 'brand' END AS before_brand,
       CASE WHEN entity = 'Aircraft' THEN (old_row ->> 'seats')::INTEGER END AS before_seats,
       CASE WHEN entity = 'Airport' THEN old_row ->> 'iata_code' END AS before_iata_code,
       CASE WHEN entity = 'Airport' THEN old_row ->> 'name' END AS before_name,
       CASE WHEN entity = 'Aircraft' THEN (new_row ->> 'id')::BIGINT END AS after_id,
       CASE WHEN entity = 'Aircraft' THEN new_row ->> 'brand' END AS after_brand,
       CASE WHEN entity = 'Aircraft' THEN (new_row ->> 'seats')::INTEGER END AS after_seats,
       CASE WHEN entity = 'Airport' THEN new_row ->> 'iata_code' END AS after_iata_code,
       CASE WHEN entity = 'Airport' THEN new_row ->> 'name' END AS after_name
FROM captured_changes
WHERE entity IN ('Aircraft', 'Airport')
