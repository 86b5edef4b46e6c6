WITH since_last_create AS (
    SELECT * FROM attribute_change_times QUALIFY version >= max(if(op = 'c', version, 0)) OVER (PARTITION BY id)
)
SELECT s.* EXCLUDE (version, op, record_ts), count(*) OVER (PARTITION BY s.id) AS versions,
       if(is_live, 'PRESENT', 'DELETED') AS status
FROM since_last_create s JOIN created_keys k ON entity = 'Client' AND k.id = s.id
QUALIFY version = max(version) OVER (PARTITION BY s.id)
