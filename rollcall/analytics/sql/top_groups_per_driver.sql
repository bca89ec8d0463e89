WITH totals AS (
    SELECT month_start, d, gid, sum(c)::BIGINT AS connections,
           count(DISTINCT dt)::INT AS active_days,
           nullif(sum(sum(c)) OVER (PARTITION BY month_start, d), 0) AS all_c
    FROM {{dated_history}}
    GROUP BY month_start, d, gid
)
SELECT month_start, d, row_number() OVER ranking::INT AS place, gid, connections, active_days,
       connections / all_c AS connection_share,
       sum(connections) OVER ranking / all_c AS cumulative_share
FROM totals
WHERE gid IS NOT NULL
WINDOW ranking AS (PARTITION BY month_start, d ORDER BY connections DESC, gid)
QUALIFY place <= 10
