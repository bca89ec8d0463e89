-- The rollup of the names that wrap a catalog driver.
WITH wrappers AS (
    SELECT seen.d, arg_max(known.d, length(known.d)) AS base_name,
           arg_max(family, length(known.d)) AS family
    FROM (SELECT d FROM {{explode_entries}} EXCEPT SELECT d FROM driver_catalog) AS seen
    JOIN driver_catalog AS known
        ON starts_with(seen.d, known.d || '|') OR starts_with(seen.d, known.d || ' / ')
    GROUP BY seen.d
),
unparsed AS (
    SELECT family, base_name, d, dv, gid, os, osa, p, mv AS sv, rt::DATE AS dt, max(rt) AS ts,
           coalesce(sum(count), 0)::BIGINT AS c
    FROM {{explode_entries}} JOIN wrappers USING (d)
    WHERE rt >= DATE '2023-12-19' AND rt < DATE '2024-01-29'
    GROUP BY family, base_name, d, dv, gid, os, osa, osv, p, sv, dt
)
SELECT * EXCLUDE (family) FROM {{parsed_platforms}}
