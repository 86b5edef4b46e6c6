SELECT partition_no, offset_no, record_ts, client_id AS id, firstname, lastname, email, op
FROM decoded_messages
WHERE topic = 'clients' AND client_id IN (SELECT client_id FROM requests WHERE kind = 'client')
