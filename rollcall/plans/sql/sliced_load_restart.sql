-- One uninterrupted load, with the slice of each row and the attempt that finishes it.
SELECT d, dv, gid, os, osa, p, sv, dt, ts, c,
       greatest(dt - (DATE '2024-01-29' - dt)::INT % 2, DATE '2024-01-20') AS slice_start,
       if(dt >= DATE '2024-01-25', 1, 2) AS attempt
FROM {{daily_totals}}
WHERE dt >= DATE '2024-01-20' AND dt < DATE '2024-01-29'
