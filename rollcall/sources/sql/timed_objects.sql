-- The enclosing query's "lines", each with its JSON object and real time where it has them.
SELECT *,
       CASE WHEN regexp_full_match(
                j ->> 'rt', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN timezone('UTC', try_cast(j ->> 'rt' AS TIMESTAMPTZ)) END AS rt
FROM (
    SELECT *, CASE WHEN NOT json_valid(json_text) THEN NULL
                   WHEN json_type(json_text) = 'OBJECT' THEN json_text::JSON END AS j
    FROM lines
)
