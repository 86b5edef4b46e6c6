SELECT topic, partition_no, offset_no, op, changed_at,
       (old_row ->> 'id')::BIGINT AS before_id,
       epoch_ms((old_row ->> 'datetime')::BIGINT) AS before_datetime,
       old_row ->> 'departure_iata_code' AS before_departure_iata_code,
       old_row ->> 'arrival_iata_code' AS before_arrival_iata_code,
       (old_row ->> 'aircraft_id')::BIGINT AS before_aircraft_id,
       (new_row ->> 'id')::BIGINT AS after_id,
       epoch_ms((new_row ->> 'datetime')::BIGINT) AS after_datetime,
       new_row ->> 'departure_iata_code' AS after_departure_iata_code,
       new_row ->> 'arrival_iata_code' AS after_arrival_iata_code,
       (new_row ->> 'aircraft_id')::BIGINT AS after_aircraft_id
FROM captured_changes
WHERE entity = 'Flight'
