-- One summary of the whole history.
SELECT month_start, gid, d, dv, sv, sum(c)::BIGINT AS c, count(DISTINCT dt)::INT AS active_days,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {{dated_history}}
GROUP BY ALL
