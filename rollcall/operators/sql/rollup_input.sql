-- The handshakes of the load window.
SELECT count, ts, d, dv, gid, os, osa, osv, p, sv
FROM {{flatten_handshakes}}
WHERE dt >= DATE '2023-12-19' AND dt < DATE '2024-01-29'
