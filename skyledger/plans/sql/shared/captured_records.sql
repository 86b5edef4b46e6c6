-- Every record of the capture log once, with its verdict and, for changes, its op, time and images as JSON.
WITH parsed AS (
    SELECT topic, partition_no, offset_no, record_ts, record_value,
           CASE WHEN json_valid(record_key) THEN record_key::JSON END AS k,
           CASE WHEN json_valid(record_value) THEN record_value::JSON END AS v
    FROM (SELECT DISTINCT * FROM cdc_log)
), opened AS (
    SELECT *,
           CASE WHEN json_type(k, '$.schema.name') = 'VARCHAR' THEN k ->> '$.schema.name' END AS schema_name,
           CASE WHEN split_part(schema_name, '.', 3) IN ('Airport', 'Aircraft', 'Client', 'Flight', 'Booking')
                THEN split_part(schema_name, '.', 3) END AS entity,
           CASE v ->> '$.payload.op' WHEN 'r' THEN 'c' WHEN 'c' THEN 'c' WHEN 'u' THEN 'u' WHEN 'd' THEN 'd' END AS op,
           CASE WHEN json_type(v, '$.payload.ts_ms') LIKE '%BIGINT'
                THEN try_cast(v ->> '$.payload.ts_ms' AS BIGINT) END AS ts_ms,
           CASE WHEN op IN ('u', 'd') THEN coalesce(v -> '$.payload.before', 'null') END AS old_row,
           CASE WHEN op IN ('c', 'u') THEN coalesce(v -> '$.payload.after', 'null') END AS new_row
    FROM parsed
), fields (entity, field, kind) AS (
    VALUES ('Airport', 'iata_code', 'text'), ('Airport', 'name', 'text'),
           ('Aircraft', 'id', 'bigint'), ('Aircraft', 'brand', 'text'), ('Aircraft', 'seats', 'int'),
           ('Client', 'id', 'bigint'), ('Client', 'firstname', 'text'), ('Client', 'lastname', 'text'),
           ('Client', 'email', 'text'),
           ('Flight', 'id', 'bigint'), ('Flight', 'datetime', 'millis'), ('Flight', 'departure_iata_code', 'text'),
           ('Flight', 'arrival_iata_code', 'text'), ('Flight', 'aircraft_id', 'bigint'),
           ('Booking', 'flight_id', 'bigint'), ('Booking', 'client_id', 'bigint'), ('Booking', 'seat_number', 'int'),
           ('Booking', 'state', 'text')
), flawed AS (
    SELECT DISTINCT topic, partition_no, offset_no, true AS is_flawed
    FROM (SELECT topic, partition_no, offset_no, entity, unnest([old_row, new_row]) AS image FROM opened)
    JOIN fields USING (entity)
    WHERE image IS NOT NULL AND (
        CASE WHEN kind = 'text' THEN json_type(image -> field) = 'VARCHAR'
             WHEN json_type(image -> field) NOT LIKE '%BIGINT' THEN false
             WHEN kind = 'int' THEN try_cast(image ->> field AS INTEGER) IS NOT NULL
             WHEN kind = 'bigint' THEN try_cast(image ->> field AS BIGINT) IS NOT NULL
             ELSE try_cast(image ->> field AS BIGINT) BETWEEN -62135596800000 AND 253402300799999 END IS NOT TRUE
        OR entity = 'Flight' AND (image ->> 'departure_iata_code') = (image ->> 'arrival_iata_code'))
)
SELECT topic, partition_no, offset_no, record_ts, entity, op, ts_ms, old_row, new_row,
       CASE WHEN record_value IS NULL THEN 'tombstone'
            WHEN json_type(v) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN schema_name IS NULL THEN 'bad_key'
            WHEN entity IS NULL THEN 'unknown_table'
            WHEN op IS NULL THEN 'bad_op'
            WHEN is_flawed IS NULL AND ts_ms BETWEEN -62135596800000 AND 253402300799999 THEN 'change'
            ELSE 'bad_payload' END AS verdict
FROM opened LEFT JOIN flawed USING (topic, partition_no, offset_no)
