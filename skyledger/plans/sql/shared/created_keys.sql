-- The last event of every key that has a create, and whether the key is live.
SELECT *, op <> 'd' OR entity IN ('Airport', 'Aircraft') AS is_live
FROM decoded_events
WINDOW w AS (PARTITION BY entity, entity_key)
QUALIFY log_place = max(log_place) OVER w AND bool_or(op = 'c') OVER w
