SELECT entity, entity_key, if(entity = 'Client', lower(email), flight_id || '#' || seat_number) AS shared_value,
       count(*) OVER (PARTITION BY entity, shared_value) AS holders
FROM created_keys
WHERE is_live AND entity IN ('Client', 'Booking')
QUALIFY holders > 1
