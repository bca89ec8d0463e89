-- What each of three loads appends, in all and by parse status.
WITH loads(load_no, first_day, end_day) AS (
    VALUES (1, DATE '2023-12-18', DATE '2024-01-28'),
           (2, DATE '2024-01-27', DATE '2024-01-29'),
           (3, DATE '2023-12-01', DATE '2023-12-08')
), appended AS (
    FROM loads JOIN {{enriched_totals}} ON dt >= first_day AND dt < end_day
), always AS (
    SELECT load_no, unnest(['written', 'parsed', 'no_rule']) AS kind FROM loads
)
SELECT load_no, kind, NULL::VARCHAR AS d, NULL::VARCHAR AS p,
       count(c) FILTER (kind IN ('written', parse_status)) AS n_rows,
       coalesce(sum(c) FILTER (kind IN ('written', parse_status)), 0)::BIGINT AS connections
FROM always LEFT JOIN appended USING (load_no)
GROUP BY load_no, kind
UNION ALL
SELECT load_no, parse_status, d, p, count(*), sum(c)::BIGINT
FROM appended
WHERE parse_status IN ('error', 'no_platform')
GROUP BY load_no, parse_status, d, p
