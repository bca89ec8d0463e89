-- The stored history as rows of the daily table.
SELECT * EXCLUDE (week_start, month_start, family) FROM {{enriched_history}}
