-- The last message of every key of the JSON topics.
SELECT * FROM decoded_messages QUALIFY log_place = max(log_place) OVER (PARTITION BY topic, flight_id, client_id)
