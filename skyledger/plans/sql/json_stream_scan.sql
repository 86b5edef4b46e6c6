SELECT * EXCLUDE (log_place) FROM decoded_messages
