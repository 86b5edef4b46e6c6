SELECT b.partition_no, b.offset_no, b.flight_id, b.client_id, b.seat_number, b.record_ts, f.departure,
       epoch_ms(f.departure) - epoch_ms(date_trunc('millisecond', b.record_ts)) AS diff_ms
FROM decoded_messages b
JOIN decoded_messages f ON f.topic = 'flights' AND f.flight_id = b.flight_id AND f.record_ts <= b.record_ts
WHERE b.topic = 'bookings' AND b.op = 'u'
QUALIFY f.log_place = max(f.log_place) OVER (PARTITION BY b.log_place) AND diff_ms <= 86400000
