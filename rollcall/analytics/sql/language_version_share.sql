WITH versions AS (
    SELECT month_start, family, if(family = 'scala', lver_scala, lver) AS language_version, gid, c
    FROM {{enriched_history}}
    WHERE language_version IS NOT NULL
),
families AS (SELECT month_start, family, count(DISTINCT gid) AS n FROM versions GROUP BY ALL)
SELECT month_start, family, language_version, sum(c)::BIGINT AS connections,
       count(DISTINCT gid) AS n_groups, n_groups / nullif(max(n), 0) AS group_share
FROM versions JOIN families USING (month_start, family)
GROUP BY month_start, family, language_version
