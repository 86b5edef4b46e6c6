SELECT * FROM newest_client_attributes SEMI JOIN client USING (id)
WHERE ts_firstname IS NOT NULL AND ts_lastname IS NOT NULL AND ts_email IS NOT NULL
