SELECT id, row_number() OVER (PARTITION BY id ORDER BY f.age, l.age, e.age) AS place,
       f.text_value AS firstname, l.text_value AS lastname, e.text_value AS email,
       f.changed_at AS ts_firstname, l.changed_at AS ts_lastname, e.changed_at AS ts_email
FROM client
JOIN attribute_versions f ON f.client_id = id AND f.attribute_name = 'firstname'
JOIN attribute_versions l ON l.client_id = id AND l.attribute_name = 'lastname'
JOIN attribute_versions e ON e.client_id = id AND e.attribute_name = 'email'
