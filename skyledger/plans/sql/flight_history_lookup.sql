SELECT flight_id, coalesce(version, 0) AS version, h.* EXCLUDE (id, version, status),
       coalesce(status, if(flight_id IN (SELECT id FROM flight), 'PRESENT', 'NEVER_PRESENT')) AS status
FROM (SELECT DISTINCT flight_id FROM requests WHERE kind = 'flight' AND flight_id IS NOT NULL)
LEFT JOIN flight_history h ON id = flight_id
