WITH owners AS (
    SELECT 'Client' AS topic, NULL AS flight_id, id AS client_id, 3 AS attributes, [] AS fixed FROM client
    UNION ALL SELECT 'Flight', id, NULL, 1, [departure_iata_code, arrival_iata_code, aircraft_id::VARCHAR] FROM flight
    UNION ALL SELECT 'Booking', flight_id, client_id, 2, [] FROM booking
), owned AS (
    SELECT topic, concat_ws('#', o.flight_id, o.client_id) AS record_key, attributes, fixed, changed_at,
        list_position(['firstname', 'lastname', 'email', 'datetime', 'seat_number', 'state'], attribute_name) AS place,
        CASE attribute_name
            WHEN 'datetime' THEN regexp_replace(strftime(datetime, '%Y-%m-%dT%H:%M:%S'), ':00$', '')
            WHEN 'seat_number' THEN seat_number::VARCHAR ELSE text_value END AS field
    FROM attribute_versions v JOIN owners o
        ON v.flight_id IS NOT DISTINCT FROM o.flight_id AND v.client_id IS NOT DISTINCT FROM o.client_id
), in_force AS (
    SELECT topic, record_key, record_ts, attributes, fixed, place, field
    FROM (SELECT DISTINCT topic, record_key, changed_at AS record_ts FROM owned) JOIN owned USING (topic, record_key)
    WHERE changed_at <= record_ts
    QUALIFY changed_at = max(changed_at) OVER (PARTITION BY topic, record_key, record_ts, place)
), whole_rows AS (
    SELECT topic, record_key, record_ts, list(field ORDER BY place) || fixed AS fields,
        CASE WHEN count(field) < attributes THEN 'incomplete'
             WHEN contains(array_to_string(fields, ''), '#') THEN 'unencodable' ELSE 'published' END AS outcome
    FROM in_force GROUP BY topic, record_key, record_ts, attributes, fixed
)
SELECT topic, record_key, record_ts, outcome, CASE WHEN outcome = 'published' THEN concat_ws('#',
    if(record_ts = min(record_ts) OVER (PARTITION BY topic, record_key, outcome), 'c', 'u'),
    record_key, array_to_string(fields, '#')) END AS record_value
FROM whole_rows
