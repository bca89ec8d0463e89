-- The requests one after the other, each handing the day to resume from to the next.
WITH RECURSIVE days AS MATERIALIZED (
    SELECT dt, count(*) AS n, sum(c) AS c FROM {{daily_totals}} GROUP BY dt
),
calls AS MATERIALIZED (
    SELECT request_id, row_number() OVER (ORDER BY request_id) AS turn,
           default_dates IS NOT FALSE AS resumes, timezone('UTC', requested_at)::DATE AS today,
           [if(regexp_full_match(typed, '[0-9]{8}') AND typed >= '0001',
               try_strptime(typed, '%Y%m%d')::DATE, NULL)
            FOR typed IN [start_date, end_date]] AS bounds
    FROM load_requests
),
windows(turn, request_id, since, until, resume_from) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::DATE, NULL::DATE,
           coalesce((SELECT max(dt) + 1 FROM {{dated_history}}), (SELECT min(dt) FROM days))
    UNION ALL
    SELECT turn, request_id, since, until,
           greatest(resume_from, (SELECT max(dt) + 1 FROM days WHERE dt >= since AND dt < until))
    FROM (
        SELECT calls.turn, calls.request_id, resume_from,
               if(resumes, resume_from, bounds[1]) AS since, if(resumes, today, bounds[2]) AS until
        FROM windows JOIN calls ON calls.turn = windows.turn + 1
    )
)
SELECT request_id,
       CASE WHEN since < until THEN 'loaded' WHEN since >= until THEN 'empty' ELSE 'rejected'
       END AS status,
       if(until IS NULL, NULL, since) AS window_start, if(since IS NULL, NULL, until) AS window_end,
       coalesce(sum(n), 0)::BIGINT AS rows_loaded, coalesce(sum(c), 0)::BIGINT AS connections
FROM windows LEFT JOIN days ON dt >= since AND dt < until
WHERE turn > 0
GROUP BY request_id, since, until
