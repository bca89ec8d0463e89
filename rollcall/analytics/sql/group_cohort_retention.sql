SELECT d, cohort_week, ((week_start - cohort_week) // 7)::INT AS week_offset,
       count(*) AS cohort_size, count(*) FILTER (week_start IN active_in) AS active_groups,
       active_groups / cohort_size AS retention
FROM {{group_weeks}}
WHERE gid IS NOT NULL AND week_start >= cohort_week
GROUP BY d, cohort_week, week_start
