WITH accepted AS (
    SELECT client_id AS id, email, seq
    FROM valid_commands u SEMI JOIN client ON client.id = client_id
    WHERE command = 'update_client_email'
      AND NOT EXISTS (FROM client other WHERE lower(other.email) = lower(u.email) AND other.id <> u.client_id)
    QUALIFY client_id = arg_min(client_id, seq) OVER (PARTITION BY lower(email))
)
SELECT id, firstname, lastname, coalesce(arg_max(a.email, seq), c.email) AS email, max(seq) AS seq
FROM client c LEFT JOIN accepted a USING (id)
GROUP BY id, firstname, lastname, c.email
