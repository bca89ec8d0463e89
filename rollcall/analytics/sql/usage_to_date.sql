SELECT dt, d, source, sum(c)::BIGINT AS connections, count(DISTINCT gid) AS n_groups
FROM (
    SELECT dt, d, gid, c, 'stored' AS source FROM {{dated_history}}
    UNION ALL
    SELECT dt, d, gid, c, if(dt = DATE '2024-01-29', 'unfinished', 'raw')
    FROM {{daily_totals}}
    WHERE dt > ALL (SELECT DISTINCT dt FROM {{dated_history}}) AND dt <= DATE '2024-01-29'
)
GROUP BY ALL
