WITH keyed AS (
    SELECT client_id, firstname, lastname, email, seq
    FROM valid_commands ANTI JOIN client ON id = client_id
    WHERE command = 'create_client'
    QUALIFY seq = min(seq) OVER (PARTITION BY client_id)
)
SELECT *, NULL::BIGINT AS seq FROM client
UNION ALL
SELECT * FROM keyed
WHERE lower(email) NOT IN (SELECT lower(email) FROM client)
QUALIFY seq = min(seq) OVER (PARTITION BY lower(email))
