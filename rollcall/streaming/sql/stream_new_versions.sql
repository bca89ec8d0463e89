SELECT d, dv, min(ts) AS first_seen, max(ts) AS last_seen,
       first(gid ORDER BY ts, gid NULLS LAST) AS first_gid, count(*) AS n_entries
FROM {{flatten_handshakes}} ANTI JOIN stored_rollup USING (d, dv)
WHERE dv IS NOT NULL
GROUP BY d, dv
