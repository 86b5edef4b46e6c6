SELECT *, NULL::BIGINT AS seq FROM flight
UNION ALL
SELECT flight_id, datetime, departure_iata_code, arrival_iata_code, aircraft_id, seq
FROM valid_commands ANTI JOIN flight ON id = flight_id
WHERE command = 'create_flight'
  AND departure_iata_code IN (SELECT iata_code FROM airport)
  AND arrival_iata_code IN (SELECT iata_code FROM airport)
  AND aircraft_id IN (SELECT id FROM aircraft)
QUALIFY seq = min(seq) OVER (PARTITION BY flight_id)
