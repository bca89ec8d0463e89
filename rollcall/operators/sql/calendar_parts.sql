-- The UTC calendar parts of every report.
SELECT report_id, rt, day(rt)::INT AS day, month(rt)::INT AS month, year(rt)::INT AS year,
       rt::DATE AS dt
FROM {{scan_telemetry}}
