-- The reports of the load window.
SELECT report_id, rt, gid, mv, landed_at, len(entries)::INT AS n_entries
FROM {{scan_telemetry}}
WHERE rt >= DATE '2023-12-19' AND rt < DATE '2024-01-29'
