WITH counted AS (
    SELECT * FROM decoded_events
    WHERE entity = 'Client' AND op <> 'd'
    QUALIFY bool_or(op = 'c') OVER (PARTITION BY id ORDER BY log_place)
), compared AS (
    SELECT *, op = 'c' OR firstname <> lag(firstname) OVER w AS sets_firstname,
              op = 'c' OR lastname <> lag(lastname) OVER w AS sets_lastname,
              op = 'c' OR email <> lag(email) OVER w AS sets_email
    FROM counted
    WINDOW w AS (PARTITION BY id ORDER BY log_place)
)
SELECT id, row_number() OVER so_far AS version, op, record_ts, firstname, lastname, email,
       last_value(if(sets_firstname, record_ts, NULL) IGNORE NULLS) OVER so_far AS ts_firstname,
       last_value(if(sets_lastname, record_ts, NULL) IGNORE NULLS) OVER so_far AS ts_lastname,
       last_value(if(sets_email, record_ts, NULL) IGNORE NULLS) OVER so_far AS ts_email
FROM compared
WINDOW so_far AS (PARTITION BY id ORDER BY log_place)
