WITH used AS (
    SELECT gid, d, list(DISTINCT dt) AS used_on, count(*) OVER (PARTITION BY d) AS n
    FROM {{dated_history}}
    WHERE gid IS NOT NULL
    GROUP BY gid, d
)
SELECT a.d AS d_a, b.d AS d_b, a.n AS groups_a, b.n AS groups_b, count(*) AS groups_both,
       count(*) FILTER (list_has_any(a.used_on, b.used_on)) AS same_day_groups,
       groups_both / (a.n + b.n - groups_both) AS jaccard,
       groups_both * (SELECT count(DISTINCT gid) FROM used) / (a.n * b.n) AS lift
FROM used AS a JOIN used AS b ON a.gid = b.gid AND a.d < b.d
GROUP BY a.d, b.d, a.n, b.n
