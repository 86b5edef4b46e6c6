SELECT partition_no, offset_no, client_id AS id, firstname, lastname, email, op
FROM decoded_messages
WHERE firstname LIKE 'A%'
