WITH firsts AS (
    SELECT d, gid, line, min(dt) AS dt, min(min(dt)) OVER (PARTITION BY d, line) AS first_day
    FROM {{lined_history}}
    WHERE gid IS NOT NULL AND line IS NOT NULL
    GROUP BY d, gid, line
),
adoptions AS (
    SELECT d, line, first_day, list_sort(list((dt - first_day)::INT)) AS lags, count(*) AS n
    FROM firsts AS this
    WHERE EXISTS (
        FROM firsts WHERE d = this.d AND gid = this.gid AND line < this.line AND dt < this.dt)
    GROUP BY ALL
)
SELECT d, array_to_string(line, '.') AS release_line, first_day, n AS n_adopters,
       len([lag FOR lag IN lags IF lag <= 30]) AS within_30_days,
       lags[(n + 1) // 2] AS median_lag, lags[(9 * n + 9) // 10] AS p90_lag
FROM adoptions
