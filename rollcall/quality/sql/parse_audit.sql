SELECT d, p, parse_status, count(*) AS n_rows
FROM {{enriched_history}}
WHERE parse_status IN ('error', 'no_platform')
GROUP BY ALL
