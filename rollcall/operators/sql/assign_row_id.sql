-- The totals of the load window with their ids.
SELECT dt, d, dv, gid, os, osa, osv, p, sv, ts, c, left(sha256(identity), 24) AS _id
FROM {{daily_totals}}
WHERE dt >= DATE '2023-12-19' AND dt < DATE '2024-01-29'
