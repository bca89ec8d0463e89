-- Each change in the highest line that a group uses of a driver on a day.
SELECT d, gid, dt, max(line) AS target,
       lag(max(line)) OVER (PARTITION BY d, gid ORDER BY dt) AS origin
FROM {{lined_history}}
WHERE gid IS NOT NULL AND line IS NOT NULL
GROUP BY d, gid, dt
QUALIFY origin != target
