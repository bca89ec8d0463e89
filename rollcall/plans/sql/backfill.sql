-- A range loaded into a new table.
SELECT left(sha256(identity), 24) AS _id, * EXCLUDE (identity, osv)
FROM {{enriched_totals}}
WHERE dt >= DATE '2024-01-02' AND dt < DATE '2024-01-29'
