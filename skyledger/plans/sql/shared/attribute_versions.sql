-- The rows of the attribute history whose ids fit their attribute. age is 1 for the newest version.
SELECT *, row_number() OVER (PARTITION BY attribute_name, flight_id, client_id ORDER BY changed_at DESC) AS age
FROM attribute_history
WHERE attribute_name IN ('firstname', 'lastname', 'email') AND flight_id IS NULL AND client_id IS NOT NULL
   OR attribute_name = 'datetime' AND flight_id IS NOT NULL AND client_id IS NULL
   OR attribute_name IN ('seat_number', 'state') AND flight_id IS NOT NULL AND client_id IS NOT NULL
