SELECT week_start, d, count(gid) FILTER (is_active) AS active_groups,
       count(gid) FILTER (week_start = cohort_week) AS new_groups,
       count(gid) FILTER (is_active AND was_active) AS retained_groups,
       count(gid) FILTER (is_active AND NOT was_active AND week_start > cohort_week)
           AS returned_groups,
       count(gid) FILTER (was_active AND NOT is_active) AS lost_groups
FROM (
    SELECT *, week_start IN active_in AS is_active, (week_start - 7) IN active_in AS was_active
    FROM {{group_weeks}}
)
GROUP BY week_start, d
