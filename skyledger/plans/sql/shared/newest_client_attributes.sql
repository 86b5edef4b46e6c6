-- The newest version of each attribute of every client that has any.
SELECT client_id AS id,
       max(text_value) FILTER (attribute_name = 'firstname') AS firstname,
       max(text_value) FILTER (attribute_name = 'lastname') AS lastname,
       max(text_value) FILTER (attribute_name = 'email') AS email,
       max(changed_at) FILTER (attribute_name = 'firstname') AS ts_firstname,
       max(changed_at) FILTER (attribute_name = 'lastname') AS ts_lastname,
       max(changed_at) FILTER (attribute_name = 'email') AS ts_email
FROM attribute_versions
WHERE age = 1 AND flight_id IS NULL
GROUP BY client_id
