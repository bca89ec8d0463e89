-- Sets grow one name at a time, for as long as enough groups have them.
WITH RECURSIVE used AS MATERIALIZED (
    SELECT gid, d, count(DISTINCT gid) OVER () AS n_all
    FROM {{dated_history}}
    WHERE gid IS NOT NULL
    GROUP BY gid, d
    HAVING count(DISTINCT dt) >= 5
),
holders(gid, drivers, n_all) AS (
    SELECT DISTINCT gid, []::VARCHAR[], n_all FROM used
    UNION ALL
    SELECT gid, list_append(drivers, d), used.n_all
    FROM holders JOIN used USING (gid)
    WHERE len(drivers) = 0 OR d > drivers[-1]
    QUALIFY count(*) OVER (PARTITION BY drivers, d) >= greatest(3, 0.005 * used.n_all)
)
SELECT drivers, len(drivers)::INT AS set_size, count(*) AS n_groups, n_groups / n_all AS support
FROM holders
WHERE len(drivers) > 0
GROUP BY drivers, n_all
