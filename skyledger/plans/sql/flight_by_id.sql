WITH known AS (
    SELECT *, 'PRESENT' AS status FROM flight
    UNION ALL
    SELECT id, datetime, departure_iata_code, arrival_iata_code, aircraft_id, 'DELETED'
    FROM last_changes ANTI JOIN flight USING (id)
    WHERE entity = 'Flight'
)
SELECT request_id, flight_id, known.* EXCLUDE (id) FROM requests JOIN known ON id = flight_id WHERE kind = 'flight'
