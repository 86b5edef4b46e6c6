WITH surviving AS (
    SELECT * FROM captured_changes
    QUALIFY log_place > max(if(op = 'd', log_place, 0)) OVER (PARTITION BY entity, entity_key)
), compared AS (
    SELECT *, lag(image) OVER (PARTITION BY entity, entity_key ORDER BY log_place) AS previous FROM surviving
), owners (entity, attribute_name) AS (
    VALUES ('Client', 'firstname'), ('Client', 'lastname'), ('Client', 'email'), ('Flight', 'datetime'),
           ('Booking', 'seat_number'), ('Booking', 'state')
)
SELECT topic, partition_no, offset_no, attribute_name,
       if(entity = 'Flight', id, flight_id) AS flight_id, if(entity = 'Client', id, client_id) AS client_id, changed_at,
       if(attribute_name IN ('seat_number', 'datetime'), NULL, image ->> attribute_name) AS text_value,
       if(attribute_name = 'seat_number', seat_number, NULL) AS seat_number, datetime
FROM compared JOIN owners USING (entity)
WHERE op = 'c' OR (image ->> attribute_name) IS DISTINCT FROM (previous ->> attribute_name)
