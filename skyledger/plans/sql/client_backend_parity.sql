WITH held AS (
    SELECT 'captured' AS store, id, firstname, lastname, email, op FROM last_changes WHERE entity = 'Client'
    UNION ALL
    SELECT 'events', id, firstname, lastname, email, op FROM decoded_events WHERE entity = 'Client'
    QUALIFY log_place = max(log_place) OVER (PARTITION BY id)
    UNION ALL
    SELECT 'messages', client_id, firstname, lastname, email, op FROM last_messages WHERE topic = 'clients'
    UNION ALL
    SELECT 'versions', id, firstname, lastname, email, NULL FROM newest_client_attributes
), verdicts AS (
    SELECT id, store,
           if(h.firstname = c.firstname AND h.lastname = c.lastname AND h.email = c.email,
              'same', 'different') AS verdict
    FROM client c JOIN held h USING (id)
    WHERE op IS DISTINCT FROM 'd'
)
SELECT id,
       coalesce(max(verdict) FILTER (store = 'captured'), 'absent') AS in_cdc_log,
       coalesce(max(verdict) FILTER (store = 'events'), 'absent') AS in_event_log,
       coalesce(max(verdict) FILTER (store = 'messages'), 'absent') AS in_json_log,
       coalesce(max(verdict) FILTER (store = 'versions'), 'absent') AS in_attribute_history
FROM client LEFT JOIN verdicts USING (id)
GROUP BY id
