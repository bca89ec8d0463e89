WITH history AS (FROM {{dated_history}}),
months AS (
    SELECT month_start, sum(c) AS all_c, count(DISTINCT gid) AS all_groups FROM history GROUP BY ALL
),
drivers AS (
    SELECT month_start, d, sum(c)::BIGINT AS connections, count(DISTINCT gid) AS n_groups
    FROM history GROUP BY ALL
)
SELECT this.*, this.connections / nullif(all_c, 0) AS connection_share,
       this.n_groups / nullif(all_groups, 0) AS group_share,
       rank() OVER (PARTITION BY this.month_start ORDER BY this.n_groups DESC)::INT AS group_rank,
       CASE WHEN this.month_start > (SELECT min(month_start) FROM months)
            THEN this.n_groups - coalesce(earlier.n_groups, 0) END AS group_change
FROM drivers AS this
JOIN months ON months.month_start = this.month_start
LEFT JOIN drivers AS earlier
    ON earlier.d = this.d AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
