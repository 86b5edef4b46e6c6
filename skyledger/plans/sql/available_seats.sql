SELECT flight_id, unnest(range(1, seats + 1))::INTEGER AS seat_number FROM flight_capacity
EXCEPT
SELECT flight_id, seat_number FROM booking
