WITH unparsed AS (
    FROM {{flatten_handshakes}} JOIN driver_catalog USING (d)
    WHERE family IN ('python', 'ruby', 'dotnet')
),
kept AS (FROM {{parsed_platforms}} WHERE parse_status = 'parsed'),
families AS (SELECT family, count(DISTINCT gid) AS n FROM kept GROUP BY ALL)
SELECT family, if(family = 'dotnet', fr_name, fr) AS framework, fr_version AS framework_version,
       coalesce(sum(count), 0)::BIGINT AS connections, count(DISTINCT gid) AS n_groups,
       min(ts) AS first_seen, max(ts) AS last_seen, n_groups / nullif(max(n), 0) AS group_share
FROM kept JOIN families USING (family)
GROUP BY family, framework, framework_version
