SELECT request_id, client_id, firstname, lastname, email
FROM requests JOIN last_messages USING (client_id)
WHERE kind = 'client' AND topic = 'clients'
