-- Every message of the JSON topics once, with typed members. log_place numbers them in log order.
WITH parsed AS (
    SELECT topic, partition_no, offset_no, record_ts,
           CASE WHEN json_valid(record_key) THEN record_key::JSON END AS k,
           CASE WHEN json_valid(record_value) THEN record_value::JSON END AS v,
           CASE topic WHEN 'flights' THEN k WHEN 'bookings' THEN k -> 'flight_id' END AS flight_part,
           CASE topic WHEN 'clients' THEN k WHEN 'bookings' THEN k -> 'client_id' END AS client_part
    FROM (SELECT DISTINCT * FROM json_log)
), typed AS (
    SELECT topic, partition_no, offset_no, record_ts, v,
           CASE WHEN json_type(flight_part) LIKE '%BIGINT' THEN try_cast(flight_part AS BIGINT) END AS flight_id,
           CASE WHEN json_type(client_part) LIKE '%BIGINT' THEN try_cast(client_part AS BIGINT) END AS client_id,
           v ->> 'op' AS op,
           CASE WHEN topic = 'clients' THEN v ->> 'firstname' END AS firstname,
           CASE WHEN topic = 'clients' THEN v ->> 'lastname' END AS lastname,
           CASE WHEN topic = 'clients' THEN v ->> 'email' END AS email,
           CASE WHEN topic = 'flights'
                     AND regexp_full_match(v ->> 'departure', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(v ->> 'departure' AS TIMESTAMP) END AS departure,
           CASE WHEN topic = 'bookings' AND json_type(v -> 'seat_number') LIKE '%BIGINT'
                THEN try_cast(v ->> 'seat_number' AS INTEGER) END AS seat_number
    FROM parsed
    WHERE json_type(v) = 'OBJECT'
)
SELECT * EXCLUDE (v), row_number() OVER (ORDER BY offset_no, partition_no, topic) AS log_place
FROM typed
WHERE (op IS NULL OR json_type(v -> 'op') = 'VARCHAR') AND CASE topic
    WHEN 'clients' THEN client_id IS NOT NULL
                        AND (firstname IS NULL OR json_type(v -> 'firstname') = 'VARCHAR')
                        AND (lastname IS NULL OR json_type(v -> 'lastname') = 'VARCHAR')
                        AND (email IS NULL OR json_type(v -> 'email') = 'VARCHAR')
    WHEN 'flights' THEN flight_id IS NOT NULL AND (departure IS NOT NULL OR (v ->> 'departure') IS NULL)
    WHEN 'bookings' THEN flight_id IS NOT NULL AND client_id IS NOT NULL
                         AND (seat_number IS NOT NULL OR (v ->> 'seat_number') IS NULL) END
