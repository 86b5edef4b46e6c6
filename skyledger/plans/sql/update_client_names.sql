WITH last_updates AS (
    SELECT * FROM valid_commands QUALIFY seq = max(seq) OVER (PARTITION BY command, client_id)
)
SELECT id, coalesce(f.firstname, c.firstname) AS firstname, coalesce(l.lastname, c.lastname) AS lastname, c.email,
       f.seq AS firstname_seq, l.seq AS lastname_seq
FROM client c
LEFT JOIN last_updates f ON f.client_id = id AND f.command = 'update_client_firstname'
LEFT JOIN last_updates l ON l.client_id = id AND l.command = 'update_client_lastname'
