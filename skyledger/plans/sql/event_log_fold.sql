WITH counted AS (
    SELECT *, arg_max(op, log_place) OVER w AS last_op
    FROM decoded_events
    WHERE op = 'c' OR entity IN ('Client', 'Flight', 'Booking')
    WINDOW w AS (PARTITION BY entity, entity_key)
    QUALIFY log_place >= min(if(op = 'c', log_place, NULL)) OVER w
)
SELECT entity, entity_key, if(last_op = 'd', 'DELETED', 'PRESENT') AS status, name, brand, seats,
       firstname, lastname, email, datetime, departure_iata_code, arrival_iata_code, aircraft_id, seat_number, state
FROM counted
WHERE op <> 'd'
QUALIFY log_place = max(log_place) OVER (PARTITION BY entity, entity_key)
