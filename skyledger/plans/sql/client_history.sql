SELECT client_id, coalesce(version, 0) AS version, op, changed_at, firstname, lastname, email,
       coalesce(status, if(client_id IN (SELECT id FROM client), 'PRESENT', 'NEVER_PRESENT')) AS status
FROM (SELECT DISTINCT client_id FROM requests WHERE kind = 'client' AND client_id IS NOT NULL)
LEFT JOIN clients_history ON id = client_id
