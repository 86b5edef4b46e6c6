SELECT id, row_number() OVER w AS version, op, changed_at, lead(changed_at) OVER w AS next_changed_at,
       firstname, lastname, email, if(id IN (SELECT id FROM client), 'PRESENT', 'DELETED') AS status
FROM captured_changes
WHERE entity = 'Client'
WINDOW w AS (PARTITION BY id ORDER BY log_place)
