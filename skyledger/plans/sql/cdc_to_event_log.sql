SELECT topic, partition_no, offset_no, entity AS out_topic, changed_at AS record_ts, entity_key AS record_key,
       concat_ws('#', op, entity_key, name, brand, seats, firstname, lastname, email,
                 regexp_replace(strftime(datetime, '%Y-%m-%dT%H:%M:%S'), ':00$', ''),
                 departure_iata_code, arrival_iata_code, aircraft_id, seat_number, state) AS record_value
FROM captured_changes
WHERE concat(iata_code, name, brand, firstname, lastname, email, departure_iata_code, arrival_iata_code, state)
      NOT LIKE '%#%'
