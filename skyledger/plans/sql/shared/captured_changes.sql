-- The captured changes with the columns of their images. log_place numbers them in log order.
SELECT topic, partition_no, offset_no, record_ts, entity, op, old_row, new_row,
       row_number() OVER (ORDER BY offset_no, partition_no, topic) AS log_place,
       epoch_ms(ts_ms) AT TIME ZONE 'UTC' AS changed_at,
       coalesce(new_row, old_row) AS image,
       CASE WHEN entity = 'Airport' THEN image ->> 'iata_code' END AS iata_code,
       CASE WHEN entity = 'Airport' THEN image ->> 'name' END AS name,
       CASE WHEN entity IN ('Aircraft', 'Client', 'Flight') THEN (image ->> 'id')::BIGINT END AS id,
       CASE WHEN entity = 'Aircraft' THEN image ->> 'brand' END AS brand,
       CASE WHEN entity = 'Aircraft' THEN (image ->> 'seats')::INTEGER END AS seats,
       CASE WHEN entity = 'Client' THEN image ->> 'firstname' END AS firstname,
       CASE WHEN entity = 'Client' THEN image ->> 'lastname' END AS lastname,
       CASE WHEN entity = 'Client' THEN image ->> 'email' END AS email,
       CASE WHEN entity = 'Flight' THEN epoch_ms((image ->> 'datetime')::BIGINT) END AS datetime,
       CASE WHEN entity = 'Flight' THEN image ->> 'departure_iata_code' END AS departure_iata_code,
       CASE WHEN entity = 'Flight' THEN image ->> 'arrival_iata_code' END AS arrival_iata_code,
       CASE WHEN entity = 'Flight' THEN (image ->> 'aircraft_id')::BIGINT END AS aircraft_id,
       CASE WHEN entity = 'Booking' THEN (image ->> 'flight_id')::BIGINT END AS flight_id,
       CASE WHEN entity = 'Booking' THEN (image ->> 'client_id')::BIGINT END AS client_id,
       CASE WHEN entity = 'Booking' THEN (image ->> 'seat_number')::INTEGER END AS seat_number,
       CASE WHEN entity = 'Booking' THEN image ->> 'state' END AS state,
       concat_ws('#', iata_code, id, flight_id, client_id) AS entity_key
FROM captured_records
WHERE verdict = 'change'
