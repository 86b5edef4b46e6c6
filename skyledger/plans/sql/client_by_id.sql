WITH known AS (
    SELECT *, 'PRESENT' AS status FROM client
    UNION ALL
    SELECT id, firstname, lastname, email, 'DELETED'
    FROM last_changes ANTI JOIN client USING (id)
    WHERE entity = 'Client'
)
SELECT request_id, client_id, known.* EXCLUDE (id) FROM requests JOIN known ON id = client_id WHERE kind = 'client'
