WITH observations AS (
    SELECT gid, rt, max(mv) AS sv, lag(max(mv)) OVER (PARTITION BY gid ORDER BY rt) AS previous_sv,
           row_number() OVER (PARTITION BY gid ORDER BY rt) AS n,
           count(*) OVER (PARTITION BY gid) AS n_all
    FROM {{scan_telemetry}}
    WHERE gid IS NOT NULL AND rt IS NOT NULL AND mv IS NOT NULL
    GROUP BY gid, rt
)
SELECT gid, rt AS valid_from, lead(rt) OVER runs AS valid_to, sv, previous_sv,
       valid_to IS NULL AS is_current, coalesce(lead(n) OVER runs, n_all + 1) - n AS n_observations
FROM observations
WHERE sv IS DISTINCT FROM previous_sv
WINDOW runs AS (PARTITION BY gid ORDER BY rt)
