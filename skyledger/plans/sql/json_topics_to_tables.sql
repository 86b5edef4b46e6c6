SELECT topic, concat_ws('#', flight_id, client_id) AS entity_key, offset_no,
       firstname, lastname, email, departure, seat_number
FROM last_messages
