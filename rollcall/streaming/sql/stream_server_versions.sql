SELECT gid, current_sv, max(rt) AS last_seen,
       first(mv ORDER BY rt DESC, mv DESC) FILTER (mv != current_sv) AS previous_sv,
       max(rt) FILTER (mv != current_sv) AS previous_seen, count(DISTINCT mv)::INT AS n_versions
FROM (
    SELECT gid, rt, mv, first(mv) OVER (PARTITION BY gid ORDER BY rt DESC, mv DESC) AS current_sv
    FROM {{scan_telemetry}}
    WHERE gid IS NOT NULL AND rt IS NOT NULL AND mv IS NOT NULL
)
GROUP BY gid, current_sv
