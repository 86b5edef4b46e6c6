SELECT topic, partition_no, offset_no, entity, verdict FROM captured_records
