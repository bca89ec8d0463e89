-- The history and the finished days after it.
FROM {{write_rollup}}
UNION ALL BY NAME
SELECT left(sha256(identity || '1:0'), 24) AS _id, * EXCLUDE (identity, osv)
FROM {{enriched_totals}}
WHERE dt > ALL (SELECT DISTINCT dt FROM {{dated_history}}) AND dt < DATE '2024-01-29'
