WITH RECURSIVE states AS MATERIALIZED (FROM {{weekly_lines}}),
lines AS MATERIALIZED (SELECT DISTINCT d, line FROM states),
observed AS MATERIALIZED (
    SELECT a.d, a.line, b.line AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.d, a.line) AS chance
    FROM states AS a
    JOIN states AS b ON b.d = a.d AND b.gid = a.gid AND b.week_start = a.week_start + 7
    GROUP BY a.d, a.line, b.line
),
shares(d, line, weeks_ahead, share) AS (
    SELECT d, line, 0, count(*) / sum(count(*)) OVER (PARTITION BY d)
    FROM (FROM states QUALIFY week_start = max(week_start) OVER (PARTITION BY d))
    GROUP BY d, line
    UNION ALL
    SELECT d, coalesce(target, line), weeks_ahead + 1, sum(share * coalesce(chance, 1))
    FROM shares LEFT JOIN observed USING (d, line)
    WHERE weeks_ahead < 26
    GROUP BY 1, 2, 3
)
SELECT d, array_to_string(line, '.') AS release_line, weeks_ahead,
       coalesce(share, 0) AS projected_share
FROM (SELECT *, unnest(range(27))::INT AS weeks_ahead FROM lines)
LEFT JOIN shares USING (d, line, weeks_ahead)
