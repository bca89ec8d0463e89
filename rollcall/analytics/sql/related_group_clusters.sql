-- Every group with all the groups it can reach.
WITH RECURSIVE apps AS MATERIALIZED (
    FROM (
        SELECT DISTINCT gid, unnest(entries).raw.application.name AS app
        FROM handshake_reports WHERE gid IS NOT NULL
    )
    WHERE app != ''
    QUALIFY count(*) OVER (PARTITION BY app) <= 5
),
reach(gid, other) AS (
    SELECT gid, gid FROM handshake_reports WHERE gid IS NOT NULL
    UNION
    SELECT reach.gid, b.gid FROM reach JOIN apps AS a ON a.gid = other JOIN apps AS b USING (app)
)
SELECT gid, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY gid
