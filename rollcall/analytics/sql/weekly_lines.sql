-- The highest line that each group used of each driver in each week.
SELECT week_start, d, gid, max(line) AS line
FROM {{lined_history}}
WHERE gid IS NOT NULL AND line IS NOT NULL
GROUP BY ALL
