WITH days AS (SELECT gid, dt, sum(c)::BIGINT AS c FROM {{dated_history}} GROUP BY ALL),
peaks AS (
    SELECT gid, max(c) AS stored_peak FROM days GROUP BY gid HAVING count(*) >= 7 AND max(c) > 0
)
SELECT gid, dt, sum(count)::BIGINT AS connections, stored_peak, connections / stored_peak AS ratio
FROM {{flatten_handshakes}} JOIN peaks USING (gid)
WHERE dt > (SELECT max(dt) FROM days)
GROUP BY gid, dt, stored_peak
HAVING connections > 2 * stored_peak
