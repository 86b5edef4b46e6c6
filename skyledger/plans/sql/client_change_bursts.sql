SELECT client_id AS id, to_timestamp(floor(epoch_ms(record_ts) / 30000) * 30) AS window_start,
       window_start + INTERVAL 30 SECONDS AS window_end, count(*) AS record_count,
       arg_max(firstname, log_place) AS last_firstname, arg_max(lastname, log_place) AS last_lastname,
       arg_max(email, log_place) AS last_email
FROM decoded_messages
WHERE topic = 'clients'
GROUP BY client_id, window_start
HAVING record_count >= 3
