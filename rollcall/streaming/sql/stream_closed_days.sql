SELECT dt, d, coalesce(sum(count), 0)::BIGINT AS connections, count(*) AS n_entries,
       count(DISTINCT gid) AS n_groups
FROM {{flatten_handshakes}}
WHERE coalesce(landed_at, ts) < dt + 3 AND dt + 3 <= (SELECT max(landed_at) FROM {{scan_telemetry}})
GROUP BY ALL
