SELECT d, array_to_string(origin, '.') AS from_line, array_to_string(target, '.') AS to_line,
       if(target > origin, 'upgrade', 'rollback') AS direction, count(*) AS n_moves,
       count(DISTINCT gid) AS n_groups, min(dt) AS first_day, max(dt) AS last_day
FROM {{line_moves}}
GROUP BY d, origin, target
