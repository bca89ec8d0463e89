WITH spans AS (
    SELECT gid, d, min(dt) AS first_day, max(dt) AS last_day, count(*) OVER (PARTITION BY d) AS n
    FROM {{dated_history}}
    WHERE gid IS NOT NULL
    GROUP BY gid, d
)
SELECT a.d AS from_d, b.d AS to_d, count(*) AS n_groups, n_groups / a.n AS share_of_source,
       avg(b.first_day - a.last_day) AS mean_gap_days
FROM spans AS a JOIN spans AS b USING (gid)
WHERE b.first_day > a.first_day AND abs(b.first_day - a.last_day) <= 14
  AND b.last_day - a.last_day >= 28
GROUP BY a.d, b.d, a.n
