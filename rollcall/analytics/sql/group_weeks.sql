-- For every week of the history, each driver and group with the weeks in which it was active.
WITH history AS (FROM {{dated_history}}),
calendar AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM history
),
pairs AS (
    SELECT d, gid, list(DISTINCT week_start) AS active_in, min(week_start) AS cohort_week
    FROM history GROUP BY ALL
)
FROM calendar, pairs
