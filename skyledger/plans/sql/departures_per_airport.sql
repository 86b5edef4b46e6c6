SELECT iata_code, name, count(*) AS flights FROM airport JOIN flight ON departure_iata_code = iata_code GROUP BY ALL
