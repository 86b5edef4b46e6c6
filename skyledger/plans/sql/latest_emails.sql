SELECT client_id, text_value AS email, row_number() OVER (ORDER BY client_id) AS place
FROM attribute_versions
WHERE attribute_name = 'email' AND age = 1
