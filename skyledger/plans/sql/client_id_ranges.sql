WITH known AS (
    SELECT id, max(status) AS status
    FROM (SELECT id, 'PRESENT' AS status FROM client
          UNION ALL
          SELECT id, 'DELETED' FROM captured_changes WHERE entity = 'Client')
    WHERE id BETWEEN 1 AND (SELECT max(id) FROM client)
    GROUP BY id
), placed AS (
    SELECT *, id - row_number() OVER (PARTITION BY status ORDER BY id) AS run, lag(id, 1, 0) OVER (ORDER BY id) AS below
    FROM known
)
SELECT min(id) AS first_id, max(id) AS last_id, status FROM placed GROUP BY status, run
UNION ALL
SELECT below + 1, id - 1, 'NEVER_PRESENT' FROM placed WHERE id > below + 1
