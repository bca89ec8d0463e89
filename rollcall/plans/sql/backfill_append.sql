-- The history and a range on top of it, whose ids are salted with the rows that each day held.
FROM {{write_rollup}}
UNION ALL BY NAME
SELECT left(sha256(identity || coalesce(strlen(held) || ':' || held, '1:0')), 24) AS _id,
       * EXCLUDE (identity, osv, held)
FROM {{enriched_totals}}
LEFT JOIN (SELECT dt, count(*)::VARCHAR AS held FROM {{dated_history}} GROUP BY dt) USING (dt)
WHERE dt >= DATE '2023-12-22' AND dt < DATE '2024-01-05'
