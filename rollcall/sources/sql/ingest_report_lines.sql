-- The status of every raw line, and the contents of those that fit the schema.
WITH lines AS (FROM report_lines),
objects AS (FROM {{timed_objects}}),
entries AS (SELECT line_id, unnest(j -> '$.entries[*]') AS e FROM objects),
entry_checks AS (
    SELECT line_id, count(*) AS n_entries, sum(try_cast(e ->> 'count' AS BIGINT)) AS connections,
           bool_or(
               list_bool_or([json_type(e, path) NOT IN ('OBJECT', 'NULL')
                             FOR path IN ['$', '$.raw', '$.raw.driver', '$.raw.os']])
               OR list_bool_or([json_type(e, '$.raw.' || path) NOT IN ('VARCHAR', 'NULL')
                                FOR path IN ['platform', 'driver.name', 'driver.version',
                                             'os.name', 'os.architecture', 'os.version']])
               OR json_type(e, '$.count') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
               OR try_cast(e ->> 'count' AS HUGEINT) > 9223372036854775807
           ) AS has_bad_entry
    FROM entries
    GROUP BY line_id
),
judged AS (
    SELECT *, CASE
        WHEN j IS NULL THEN 'not_json'
        WHEN rt IS NULL AND json_type(j, '$.rt') != 'NULL' THEN 'bad_time'
        WHEN has_bad_entry
            OR json_type(j, '$.gid') NOT IN ('VARCHAR', 'NULL')
            OR json_type(j, '$.mv') NOT IN ('VARCHAR', 'NULL')
            OR json_type(j, '$.entries') NOT IN ('ARRAY', 'NULL') THEN 'bad_type'
        ELSE 'ok' END AS status
    FROM objects LEFT JOIN entry_checks USING (line_id)
)
SELECT line_id, status, rt, j ->> 'gid' AS gid, j ->> 'mv' AS mv,
       coalesce(n_entries, 0)::INT AS n_entries, coalesce(connections, 0)::BIGINT AS connections
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status != 'ok'
