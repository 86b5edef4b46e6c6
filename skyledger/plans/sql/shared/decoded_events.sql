-- Every event of the event log once, with typed columns. log_place numbers them in log order.
WITH split AS (
    SELECT DISTINCT topic, partition_no, offset_no, record_ts, string_split(record_value, '#') AS f FROM event_log
), typed AS (
    SELECT *, f[1] AS op,
           [CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN try_cast(x AS BIGINT) END FOR x IN f] AS n,
           CASE WHEN topic = 'Airport' THEN f[2] END AS iata_code,
           CASE WHEN topic = 'Airport' THEN f[3] END AS name,
           CASE WHEN topic IN ('Aircraft', 'Client', 'Flight') THEN n[2] END AS id,
           CASE WHEN topic = 'Aircraft' THEN f[3] END AS brand,
           CASE WHEN topic = 'Aircraft' THEN try_cast(n[4] AS INTEGER) END AS seats,
           CASE WHEN topic = 'Client' THEN f[3] END AS firstname,
           CASE WHEN topic = 'Client' THEN f[4] END AS lastname,
           CASE WHEN topic = 'Client' THEN f[5] END AS email,
           CASE WHEN topic = 'Flight' AND f[3] >= '0001'
                     AND regexp_full_match(f[3], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN try_cast(left(f[3] || ':00', 19) AS TIMESTAMP) END AS datetime,
           CASE WHEN topic = 'Flight' THEN f[4] END AS departure_iata_code,
           CASE WHEN topic = 'Flight' THEN f[5] END AS arrival_iata_code,
           CASE WHEN topic = 'Flight' THEN n[6] END AS aircraft_id,
           CASE WHEN topic = 'Booking' THEN n[2] END AS flight_id,
           CASE WHEN topic = 'Booking' THEN n[3] END AS client_id,
           CASE WHEN topic = 'Booking' THEN try_cast(n[4] AS INTEGER) END AS seat_number,
           CASE WHEN topic = 'Booking' THEN f[5] END AS state
    FROM split
)
SELECT * EXCLUDE (f, n), topic AS entity, concat_ws('#', iata_code, id, flight_id, client_id) AS entity_key,
       row_number() OVER (ORDER BY offset_no, partition_no, topic) AS log_place
FROM typed
WHERE op IN ('c', 'u', 'd') AND CASE topic
    WHEN 'Airport' THEN len(f) = 3
    WHEN 'Aircraft' THEN len(f) = 4 AND id IS NOT NULL AND seats IS NOT NULL
    WHEN 'Client' THEN len(f) = 5 AND id IS NOT NULL
    WHEN 'Flight' THEN len(f) = 6 AND id IS NOT NULL AND datetime IS NOT NULL AND aircraft_id IS NOT NULL
                       AND departure_iata_code <> arrival_iata_code
    WHEN 'Booking' THEN len(f) = 5 AND flight_id IS NOT NULL AND client_id IS NOT NULL AND seat_number IS NOT NULL END
