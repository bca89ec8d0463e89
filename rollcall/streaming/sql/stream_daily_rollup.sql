SELECT * EXCLUDE (identity, day, month, year) FROM {{enriched_totals}}
