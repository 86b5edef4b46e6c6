WITH in_force AS (
    SELECT f.topic, f.partition_no, f.offset_no, b.client_id, b.flight_id, f.changed_at,
           epoch_ms(try_cast(f.old_row ->> 'datetime' AS BIGINT)) AS old_datetime, f.datetime AS new_datetime,
           b.seat_number, b.op
    FROM captured_changes f JOIN captured_changes b ON b.flight_id = f.id AND b.changed_at <= f.changed_at
    WHERE f.entity = 'Flight' AND f.op = 'u' AND old_datetime <> new_datetime
    QUALIFY row_number() OVER (PARTITION BY f.log_place, b.client_id ORDER BY b.log_place DESC) = 1
)
SELECT in_force.* EXCLUDE (op), email FROM in_force LEFT JOIN client ON id = client_id WHERE op <> 'd'
