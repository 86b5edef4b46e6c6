SELECT log_name, topic, partition_no, count(*) AS row_count, count(DISTINCT offset_no) AS record_count,
       count(DISTINCT offset_no) FILTER (record_value IS NULL) AS null_values,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset, max(record_ts) AS newest_ts
FROM (SELECT 'cdc_log' AS log_name, * FROM cdc_log
      UNION ALL SELECT 'event_log', * FROM event_log
      UNION ALL SELECT 'json_log', * FROM json_log)
GROUP BY ALL
