-- All routes, by their first step, end and length, and the best from each line.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT DISTINCT d, origin, target FROM {{line_moves}} WHERE target > origin
),
routes(d, origin, first_stop, target, n_steps) AS (
    SELECT d, origin, target, target, 1 FROM steps
    UNION
    SELECT routes.d, routes.origin, first_stop, steps.target, n_steps + 1
    FROM routes JOIN steps ON steps.d = routes.d AND steps.origin = routes.target
)
SELECT d, array_to_string(origin, '.') AS from_line,
       array_to_string(max(target), '.') AS target_line,
       array_to_string(first(first_stop ORDER BY target DESC, n_steps, first_stop DESC), '.')
           AS next_line,
       first(n_steps ORDER BY target DESC, n_steps) AS n_steps,
       count(DISTINCT target)::INT AS n_reachable
FROM routes
GROUP BY d, origin
