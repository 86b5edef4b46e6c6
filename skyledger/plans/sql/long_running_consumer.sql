WITH dated AS (
    SELECT entity, entity_key, op, log_place, (record_ts AT TIME ZONE 'UTC')::DATE AS arrival_date FROM captured_changes
), days AS (
    SELECT entity, arrival_date, count(*) AS changes FROM dated GROUP BY ALL
), standings AS (
    SELECT d.entity, d.arrival_date, d.changes, arg_max(c.op, c.log_place) AS op
    FROM days d JOIN dated c ON c.entity = d.entity AND c.arrival_date <= d.arrival_date
    GROUP BY d.entity, d.arrival_date, d.changes, c.entity_key
)
SELECT entity, arrival_date, changes,
       count(*) FILTER (op <> 'd') AS present_keys, count(*) FILTER (op = 'd') AS deleted_keys
FROM standings GROUP BY ALL
