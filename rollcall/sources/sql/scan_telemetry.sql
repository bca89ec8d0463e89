-- The raw reports, with times as UTC wall-clock values.
SELECT report_id, timezone('UTC', rt) AS rt, gid, mv, entries,
       timezone('UTC', landed_at) AS landed_at
FROM handshake_reports
