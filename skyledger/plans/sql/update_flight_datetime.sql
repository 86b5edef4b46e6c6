SELECT f.* REPLACE (coalesce(u.datetime, f.datetime) AS datetime), seq
FROM flight f LEFT JOIN valid_commands u ON flight_id = id AND command = 'update_flight_datetime'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
