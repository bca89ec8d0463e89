WITH unparsed AS (
    SELECT family, p,
           time_bucket(INTERVAL 6 HOUR, ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {{flatten_handshakes}} JOIN driver_catalog USING (d)
    WHERE family != 'none'
)
SELECT window_start, family, count(*) AS n_entries,
       count(*) FILTER (parse_status = 'error') AS n_errors,
       count(*) FILTER (parse_status = 'no_platform') AS n_no_platform,
       n_errors / n_entries AS error_rate
FROM {{parsed_platforms}}
GROUP BY window_start, family
