-- What each length of wait misses of each day.
WITH reports AS (
    SELECT rt::DATE AS dt, landed_at::DATE - dt AS delay, unnest([0, 1, 2, 7]) AS wait_days,
           coalesce(list_sum([e.count FOR e IN entries IF e.raw.driver.name IN names]), 0) AS c
    FROM (SELECT *, (SELECT list(d) FROM driver_catalog) AS names FROM {{scan_telemetry}})
    WHERE rt IS NOT NULL
)
SELECT dt, wait_days, count(*) AS n_reports, sum(c)::BIGINT AS connections,
       count(*) FILTER (delay > wait_days) AS missed_reports,
       coalesce(sum(c) FILTER (delay > wait_days), 0)::BIGINT AS missed_connections,
       missed_connections / nullif(connections, 0) AS missed_share
FROM reports
GROUP BY dt, wait_days
