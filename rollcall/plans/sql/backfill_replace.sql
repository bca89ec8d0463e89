-- The history with one week taken from the reports instead.
FROM {{write_rollup}}
WHERE dt < DATE '2023-12-16' OR dt >= DATE '2023-12-23'
UNION ALL BY NAME
SELECT left(sha256(identity), 24) AS _id, * EXCLUDE (identity, osv)
FROM {{enriched_totals}}
WHERE dt >= DATE '2023-12-16' AND dt < DATE '2023-12-23'
