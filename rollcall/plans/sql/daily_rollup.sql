-- The first load of a new table, whose ids are salted with the 0 rows that each day held.
SELECT left(sha256(identity || '1:0'), 24) AS _id, * EXCLUDE (identity, osv)
FROM {{enriched_totals}}
WHERE dt >= DATE '2023-12-19' AND dt < DATE '2024-01-29'
