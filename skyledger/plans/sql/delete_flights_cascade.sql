WITH doomed AS (
    SELECT flight_id, min(seq) AS seq
    FROM command_queue SEMI JOIN flight ON id = flight_id
    WHERE command = 'delete_flight'
    GROUP BY flight_id
)
SELECT entity, entity_key, seq, datetime, departure_iata_code, arrival_iata_code, aircraft_id, seat_number, state,
       (SELECT count(*) FROM attribute_versions v
        WHERE v.flight_id = d.flight_id AND v.client_id IS NOT DISTINCT FROM t.client_id) AS erased_versions
FROM database_rows t JOIN doomed d ON d.flight_id = if(entity = 'Flight', t.id, t.flight_id)
