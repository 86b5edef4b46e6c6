WITH split AS (
    SELECT file_name, line_no, string_split(rtrim(line_text, ','), ',') AS f,
           file_name = 'airports.csv' AND len(f) >= 2 AS is_airport,
           file_name = 'clients.csv' AND len(f) >= 3 AS is_client
    FROM import_lines
    WHERE file_name IN ('airports.csv', 'clients.csv')
), fields AS (
    SELECT file_name, line_no, if(is_airport, f[2], NULL) AS iata_code, if(is_airport, f[1], NULL) AS name,
           if(is_client, row_number() OVER (PARTITION BY is_client ORDER BY line_no), NULL) AS client_id,
           if(is_client, f[1], NULL) AS firstname, if(is_client, f[2], NULL) AS lastname,
           if(is_client, f[3], NULL) AS email,
           CASE WHEN NOT is_airport AND NOT is_client THEN 'short'
                WHEN length(iata_code) > 3 OR length(name) > 100
                     OR greatest(length(firstname), length(lastname), length(email)) > 45 THEN 'too_long' END AS flaw
    FROM split
)
SELECT file_name, line_no,
       coalesce(flaw, if(line_no = min(line_no) OVER rivals, 'loaded', 'duplicate')) AS outcome,
       iata_code, name, client_id, firstname, lastname, email
FROM fields
WINDOW rivals AS (PARTITION BY flaw, iata_code, lower(email))
