SELECT *, NULL::BIGINT AS seq FROM aircraft
UNION ALL
SELECT aircraft_id, brand, seats, seq
FROM valid_commands ANTI JOIN aircraft ON id = aircraft_id
WHERE command = 'create_aircraft'
QUALIFY seq = min(seq) OVER (PARTITION BY aircraft_id)
