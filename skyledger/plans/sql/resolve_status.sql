WITH asked AS (
    SELECT request_id, kind, upper(kind[1]) || kind[2:] AS entity,
           CASE kind WHEN 'client' THEN client_id::VARCHAR WHEN 'flight' THEN flight_id::VARCHAR
                     ELSE flight_id || '#' || client_id END AS entity_key
    FROM requests
    WHERE kind IN ('client', 'flight', 'booking')
)
SELECT request_id, kind,
       if(t.entity IS NOT NULL, 'PRESENT', if(c.entity IS NOT NULL, 'DELETED', 'NEVER_PRESENT')) AS status,
       if(t.entity IS NOT NULL, 'PRESENT', 'UNKNOWN') AS status_without_log
FROM asked LEFT JOIN database_rows t USING (entity, entity_key) LEFT JOIN last_changes c USING (entity, entity_key)
