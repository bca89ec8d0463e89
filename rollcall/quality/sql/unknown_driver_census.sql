-- The names outside the catalog. DuckDB counts edits in bytes, so each non-ASCII character is
-- first made one byte that no catalog name holds.
WITH names AS (
    SELECT d, count(*) AS n_entries, coalesce(sum(count), 0)::BIGINT AS connections,
           count(DISTINCT gid) AS n_groups, min(rt) AS first_seen, max(rt) AS last_seen
    FROM {{explode_entries}}
    WHERE d IS NOT NULL AND d NOT IN (SELECT d FROM driver_catalog)
    GROUP BY d
),
nearest AS (
    SELECT names.d, known.d AS nearest_name,
           levenshtein(lower(regexp_replace(names.d, '[^\x00-\x7f]', '?', 'g')),
                       lower(known.d))::INT AS distance
    FROM names, driver_catalog AS known
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY names.d ORDER BY distance, known.d) = 1
)
FROM names LEFT JOIN nearest USING (d)
