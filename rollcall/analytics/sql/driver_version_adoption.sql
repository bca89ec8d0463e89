SELECT week_start, d, array_to_string(line, '.') AS release_line, count(*) AS n_groups,
       n_groups / sum(n_groups) OVER (PARTITION BY week_start, d) AS group_share,
       sum(n_groups) OVER (PARTITION BY week_start, d ORDER BY line DESC)
           / sum(n_groups) OVER (PARTITION BY week_start, d) AS share_at_least
FROM {{weekly_lines}}
GROUP BY week_start, d, line
