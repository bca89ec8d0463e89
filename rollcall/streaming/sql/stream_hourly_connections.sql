SELECT date_trunc('hour', rt) AS hour_start, e.raw.driver.name AS d,
       coalesce(sum(e.count), 0)::BIGINT AS connections, count(*) AS n_entries,
       count(DISTINCT report_id) AS n_reports
FROM (SELECT report_id, rt, unnest(entries) AS e FROM (SELECT DISTINCT * FROM {{scan_telemetry}}))
WHERE rt IS NOT NULL AND e.raw.driver.name IN (SELECT d FROM driver_catalog)
GROUP BY ALL
