SELECT id FROM client ORDER BY id DESC LIMIT 1
