WITH active AS (SELECT DISTINCT d, gid, dt AS seen FROM {{dated_history}}),
days AS (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS dt FROM active
)
SELECT dt, d, count(DISTINCT gid) FILTER (seen = dt) AS active_1d,
       count(DISTINCT gid) FILTER (dt - seen BETWEEN 0 AND 6) AS active_7d,
       count(DISTINCT gid) FILTER (dt - seen BETWEEN 0 AND 27) AS active_28d,
       active_1d / nullif(active_28d, 0) AS stickiness
FROM days, active
GROUP BY dt, d
