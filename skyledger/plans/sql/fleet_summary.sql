SELECT coalesce(list(DISTINCT brand ORDER BY brand), []) AS brands,
       coalesce(round(10000 * sum(seats) / count(*)) / 10000, 0) AS avg_seats
FROM aircraft
