-- Each loaded day with the next loaded one, where days lie between them.
WITH days AS (SELECT dt, count(*) AS n FROM {{dated_history}} GROUP BY dt)
SELECT earlier.dt + 1 AS gap_start, later.dt AS gap_end, (gap_end - gap_start)::INT AS n_days,
       strftime(gap_start, '%Y%m%d') AS start_date, strftime(gap_end, '%Y%m%d') AS end_date,
       earlier.n AS rows_before, later.n AS rows_after
FROM days AS earlier ASOF JOIN days AS later ON earlier.dt < later.dt
WHERE n_days > 0
