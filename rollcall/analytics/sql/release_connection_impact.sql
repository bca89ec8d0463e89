WITH history AS (FROM {{dated_history}}),
totals AS (SELECT gid, d, dt, sum(c) AS c FROM history GROUP BY ALL),
switches AS (
    SELECT gid, d, dv, min(dt) AS switch_day FROM history WHERE dv IS NOT NULL GROUP BY ALL
),
ratios AS (
    SELECT d, dv, avg(c) FILTER (dt > switch_day) / avg(c) FILTER (dt < switch_day) AS ratio
    FROM switches JOIN totals USING (gid, d)
    WHERE abs(dt - switch_day) <= 14
    GROUP BY gid, d, dv
    HAVING count(*) FILTER (dt < switch_day) >= 3 AND count(*) FILTER (dt > switch_day) >= 3
       AND sum(c) FILTER (dt < switch_day) > 0
)
SELECT d, dv, count(*) AS n_groups, median(ratio) AS median_ratio, max(ratio) AS max_ratio
FROM ratios
GROUP BY ALL
