SELECT d, array_to_string(line, '.') AS driver_line, array_to_string(sv_line, '.') AS server_line,
       sum(c)::BIGINT AS connections, count(DISTINCT gid) AS n_groups, max(ts) AS last_seen,
       n_groups / nullif(max(n), 0) AS group_share
FROM (SELECT *, count(DISTINCT gid) OVER (PARTITION BY d, line) AS n FROM {{lined_history}})
GROUP BY d, line, sv_line
