WITH RECURSIVE uses AS (
    SELECT DISTINCT id, lower(email) AS email FROM captured_changes WHERE entity = 'Client'
), reached AS (
    SELECT DISTINCT id, id AS other FROM uses
    UNION
    SELECT r.id, b.id FROM reached r JOIN uses a ON a.id = r.other JOIN uses b ON b.email = a.email AND a.email <> ''
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
