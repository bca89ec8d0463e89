-- Every stored row with its parsed columns.
SELECT * EXCLUDE (dt, week_start, month_start, family) FROM {{enriched_history}}
