-- Reports and entries per day, by what the load does with them.
WITH reports AS (
    SELECT rt::DATE AS dt, count(*) AS n_reports, count(*) FILTER (gid IS NULL) AS no_gid_reports,
           count(*) FILTER (coalesce(len(entries), 0) = 0) AS no_entry_reports
    FROM {{scan_telemetry}}
    GROUP BY ALL
),
entries AS (FROM {{explode_entries}} LEFT JOIN driver_catalog USING (d))
SELECT reports.*, count(report_id) AS n_entries,
       count(report_id) FILTER (d IS NULL) AS nameless_entries,
       count(family) AS known_entries,
       count(d) FILTER (family IS NULL) AS unknown_entries,
       count(family) FILTER (count IS NULL) AS null_counts,
       count(family) FILTER (count < 0) AS negative_counts,
       coalesce(sum(count) FILTER (family IS NOT NULL), 0)::BIGINT AS known_connections,
       coalesce(sum(count) FILTER (family IS NULL), 0)::BIGINT AS dropped_connections
FROM reports LEFT JOIN entries ON dt IS NOT DISTINCT FROM rt::DATE
GROUP BY ALL
