SELECT (row_number() OVER (ORDER BY occupancy DESC NULLS LAST, flight_id))::INTEGER AS place, flight_id, occupancy
FROM flight_occupancies
QUALIFY place <= 10
