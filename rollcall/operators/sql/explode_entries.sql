-- One row per entry of every report.
SELECT report_id, rt, gid, mv, landed_at, e.count AS count,
       e.raw.driver.name AS d, e.raw.driver.version AS dv,
       e.raw.os.name AS os, e.raw.os.architecture AS osa, e.raw.os.version AS osv,
       e.raw.platform AS p
FROM (SELECT * EXCLUDE (entries), unnest(entries) AS e FROM {{scan_telemetry}})
