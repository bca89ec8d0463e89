-- The stored history with each row's day, week and month.
SELECT *, ts::DATE AS dt, date_trunc('week', ts)::DATE AS week_start,
       date_trunc('month', ts)::DATE AS month_start
FROM {{scan_rollup}}
