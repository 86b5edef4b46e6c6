SELECT topic, partition_no, offset_no, op, changed_at,
       (old_row ->> 'flight_id')::BIGINT AS before_flight_id,
       (old_row ->> 'client_id')::BIGINT AS before_client_id,
       (old_row ->> 'seat_number')::INTEGER AS before_seat_number,
       old_row ->> 'state' AS before_state,
       (new_row ->> 'flight_id')::BIGINT AS after_flight_id,
       (new_row ->> 'client_id')::BIGINT AS after_client_id,
       (new_row ->> 'seat_number')::INTEGER AS after_seat_number,
       new_row ->> 'state' AS after_state
FROM captured_changes
WHERE entity = 'Booking'
