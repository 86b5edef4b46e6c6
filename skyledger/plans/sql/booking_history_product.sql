SELECT flight_id, client_id, row_number() OVER (PARTITION BY flight_id, client_id ORDER BY n.age, s.age) AS place,
       n.seat_number, s.text_value AS state, n.changed_at AS ts_seat, s.changed_at AS ts_state
FROM booking
JOIN attribute_versions n USING (flight_id, client_id)
JOIN attribute_versions s USING (flight_id, client_id)
WHERE n.attribute_name = 'seat_number' AND s.attribute_name = 'state'
