WITH marked AS (
    SELECT gid, rt, list_sum([e.count FOR e IN entries]) AS c,
           rt > lag(rt) OVER (PARTITION BY gid ORDER BY rt) + INTERVAL 6 HOUR AS opens
    FROM {{scan_telemetry}}
    WHERE gid IS NOT NULL AND rt IS NOT NULL
)
SELECT gid, min(rt) AS session_start, max(rt) AS session_end, count(*) AS n_reports,
       coalesce(sum(c), 0)::BIGINT AS connections
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY gid ORDER BY rt) AS n FROM marked)
GROUP BY gid, n
