WITH history AS (FROM {{lined_history}}),
oldest AS (
    SELECT gid, d, line, sum(c)::BIGINT AS connections, max(ts) AS last_seen
    FROM history
    WHERE gid IS NOT NULL AND line IS NOT NULL AND dt > (SELECT max(dt) - 28 FROM history)
    GROUP BY gid, d, line
    QUALIFY line = min(line) OVER (PARTITION BY gid, d)
)
SELECT gid, d, array_to_string(line, '.') AS oldest_line,
       array_to_string(max(higher), '.') AS newest_line, count(*)::INT AS lines_behind,
       connections, last_seen
FROM oldest JOIN (SELECT DISTINCT d, line AS higher FROM history) USING (d)
WHERE higher > line
GROUP BY gid, d, line, connections, last_seen
HAVING lines_behind >= 3
