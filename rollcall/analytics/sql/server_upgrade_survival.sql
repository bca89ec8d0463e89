WITH history AS (FROM {{lined_history}} WHERE gid IS NOT NULL AND sv_line IS NOT NULL),
starts AS (
    SELECT gid, first(sv_line ORDER BY dt, sv_line DESC) AS origin FROM history GROUP BY gid
),
outcomes AS (
    SELECT origin, bool_or(sv_line > origin) AS upgraded,
           (coalesce(min(dt) FILTER (sv_line > origin), max(dt)) - min(dt))::INT AS duration
    FROM history JOIN starts USING (gid)
    GROUP BY gid, origin
),
steps AS (
    SELECT origin, duration_days, count(*) AS at_risk,
           count(*) FILTER (duration = duration_days AND upgraded) AS n_upgraded,
           count(*) FILTER (duration = duration_days AND NOT upgraded) AS n_censored
    FROM (SELECT DISTINCT origin, duration AS duration_days FROM outcomes)
    JOIN outcomes USING (origin)
    WHERE duration >= duration_days
    GROUP BY ALL
)
SELECT array_to_string(origin, '.') AS start_line, duration_days, at_risk, n_upgraded, n_censored,
       product(1 - n_upgraded / at_risk) OVER (PARTITION BY origin ORDER BY duration_days)
           AS survival
FROM steps
