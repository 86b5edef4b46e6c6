-- The last captured change of every key.
SELECT * FROM captured_changes QUALIFY log_place = max(log_place) OVER (PARTITION BY entity, entity_key)
