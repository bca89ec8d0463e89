-- The stored history, with times as UTC wall-clock values.
SELECT _id, d, dv, gid, os, osa, p, sv, day, month, year, timezone('UTC', ts) AS ts, c
FROM stored_rollup
