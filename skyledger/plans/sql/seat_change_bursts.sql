SELECT flight_id, client_id, to_timestamp(floor(epoch_ms(record_ts) / 30000) * 30) AS window_start,
       window_start + INTERVAL 30 SECONDS AS window_end, count(*) AS record_count,
       arg_max(seat_number, log_place) AS seat_number
FROM decoded_messages
WHERE topic = 'bookings'
GROUP BY flight_id, client_id, window_start
HAVING record_count >= 3
