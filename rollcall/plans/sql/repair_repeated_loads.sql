-- The rows of each day's latest run.
SELECT _id, substr(_id, 9, 10) AS run_id, d, dv, gid, os, osa, p, sv, dt, ts, c
FROM {{dated_history}}
QUALIFY run_id = substr(max(_id) OVER (PARTITION BY dt), 9, 10)
