-- The latest sighting of each group and driver.
SELECT gid, d, min(ts) OVER pair AS first_seen, ts AS last_seen, dv, p, os, sv,
       bool_and(is_raw) OVER pair AS is_new
FROM (
    SELECT gid, d, ts, dv, p, os, sv, false AS is_raw FROM {{scan_rollup}}
    UNION ALL
    SELECT gid, d, ts, dv, p, os, sv, true FROM {{flatten_handshakes}}
)
WHERE gid IS NOT NULL
WINDOW pair AS (PARTITION BY gid, d)
QUALIFY row_number() OVER (PARTITION BY gid, d ORDER BY ts DESC, dv DESC NULLS LAST,
                           p DESC NULLS LAST, os DESC NULLS LAST, sv DESC NULLS LAST) = 1
