-- One row per distinct content.
SELECT min(report_id) AS report_id, rt, gid, mv, min(landed_at) AS first_landed_at,
       len(entries)::INT AS n_entries, count(*) AS n_rows, count(DISTINCT report_id) AS n_ids
FROM {{scan_telemetry}}
GROUP BY rt, gid, mv, entries
