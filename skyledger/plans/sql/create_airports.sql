SELECT *, NULL::BIGINT AS seq FROM airport
UNION ALL
SELECT iata_code, name, seq
FROM valid_commands ANTI JOIN airport USING (iata_code)
WHERE command = 'create_airport'
QUALIFY seq = min(seq) OVER (PARTITION BY iata_code)
