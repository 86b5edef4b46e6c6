SELECT request_id, flight_id, c.seats, occupancy
FROM requests JOIN flight_capacity c USING (flight_id) LEFT JOIN flight_occupancies USING (flight_id)
WHERE kind = 'flight'
