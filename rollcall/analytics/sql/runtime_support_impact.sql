-- Each line set against every group of its family.
WITH recent AS (
    SELECT family, gid, c, if(family = 'scala', lver_scala, lver) AS runtime,
           split(nullif(regexp_extract(runtime, '[0-9]{1,4}[.][0-9]{1,4}'), ''), '.')::INT[] AS line
    FROM {{enriched_history}}
    WHERE dt > (SELECT max(dt) - 28 FROM {{dated_history}}) AND gid IS NOT NULL AND line IS NOT NULL
),
verdicts AS (
    SELECT family, oldest, gid, bool_or(line = oldest) AS uses, bool_or(line < oldest) AS affected,
           bool_and(line < oldest) AS stranded, sum(c) FILTER (line < oldest) AS c
    FROM (SELECT DISTINCT family, line AS oldest FROM recent) JOIN recent USING (family)
    GROUP BY ALL
)
SELECT family, array_to_string(oldest, '.') AS runtime_line, count(*) FILTER (uses) AS n_groups,
       count(*) FILTER (affected) AS groups_affected, count(*) FILTER (stranded) AS groups_stranded,
       coalesce(sum(c), 0)::BIGINT AS connections_affected,
       groups_affected / count(*) AS affected_share
FROM verdicts
GROUP BY family, oldest
