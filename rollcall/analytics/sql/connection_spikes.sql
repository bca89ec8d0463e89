WITH days AS (
    SELECT gid, dt, sum(c)::BIGINT AS connections, first(d ORDER BY c DESC, d) AS top_driver,
           max(c)::BIGINT AS top_connections
    FROM (SELECT gid, dt, d, sum(c) AS c FROM {{dated_history}} GROUP BY ALL)
    GROUP BY gid, dt
)
SELECT this.*, median(earlier.connections) AS baseline, count(*)::INT AS baseline_days
FROM days AS this
JOIN days AS earlier ON earlier.gid = this.gid AND this.dt - earlier.dt BETWEEN 1 AND 28
GROUP BY ALL
HAVING baseline_days >= 7 AND this.connections >= 100 AND this.connections >= 5 * baseline
