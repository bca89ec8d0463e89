-- The totals of the load window without the OS version.
SELECT d, dv, gid, os, osa, p, sv, ts, c, day, month, year
FROM {{daily_totals}}
WHERE dt >= DATE '2023-12-19' AND dt < DATE '2024-01-29'
