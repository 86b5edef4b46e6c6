-- What loading the five tables into the event log does to each row. The positions of the new records are left open.
SELECT d.entity AS topic, d.entity_key AS record_key,
       CASE WHEN k.entity IS NOT NULL THEN 'known'
            WHEN m.record_value IS NULL OR d.departure_iata_code = d.arrival_iata_code THEN 'unencodable'
            ELSE 'published' END AS outcome,
       if(outcome = 'published', m.record_value, NULL) AS record_value
FROM database_rows d
LEFT JOIN (SELECT DISTINCT entity, entity_key FROM decoded_events WHERE op = 'c') k USING (entity, entity_key)
LEFT JOIN migrate_database_to_event_log m ON m.topic = d.entity AND m.record_key = d.entity_key
