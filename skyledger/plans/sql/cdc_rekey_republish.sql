WITH published AS (
    SELECT lower(entity) || '-stream' AS out_topic, * FROM captured_changes WHERE entity IN ('Aircraft', 'Client')
    UNION ALL
    SELECT 'client-table', * FROM last_changes WHERE entity = 'Client'
)
SELECT out_topic, topic, partition_no, offset_no, id,
       if(entity = 'Client', to_json(struct_pack(id, firstname, lastname, email)),
          to_json(struct_pack(id, brand, seats)))::VARCHAR AS record_value,
       brand, seats, firstname, lastname, email
FROM published
