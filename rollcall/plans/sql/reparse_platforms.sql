-- The rows with their platforms parsed anew, and whether that changed the row and its day.
WITH unparsed AS (
    SELECT row_id, d, dv, gid, os, osa, p, sv, day, month, year, ts::TIMESTAMP AS ts, c, family,
           ts::DATE AS dt,
           [lver, lver_java, lver_scala, fr, fr_name, fr_version, parse_status] AS stored_values
    FROM parsed_rollup LEFT JOIN driver_catalog USING (d)
), compared AS (
    SELECT * EXCLUDE (family, stored_values),
           stored_values IS DISTINCT FROM
               [lver, lver_java, lver_scala, fr, fr_name, fr_version, parse_status] AS was_stale
    FROM {{parsed_platforms}}
)
SELECT *, bool_or(was_stale) OVER (PARTITION BY dt) AS day_rewritten FROM compared
