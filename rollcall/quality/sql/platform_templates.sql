SELECT d, parse_status, regexp_replace(p, '0x[0-9a-f]+|[0-9]+', '#', 'g') AS template,
       count(*) AS n_rows, count(DISTINCT p) AS n_platforms, count(DISTINCT gid) AS n_groups,
       min(p) AS example, n_rows / sum(n_rows) OVER (PARTITION BY d) AS row_share
FROM {{enriched_history}}
WHERE p IS NOT NULL
GROUP BY d, parse_status, template
