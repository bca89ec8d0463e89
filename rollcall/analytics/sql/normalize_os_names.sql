-- Each driver's handshakes by the listed name, or else the folded spelling, of OS and architecture.
WITH spellings AS (
    SELECT spelling,
           nullif(translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS folded
    FROM (
        SELECT unnest([os, osa]) AS spelling FROM {{flatten_handshakes}}
        UNION SELECT spelling FROM os_aliases
    )
), names AS (
    SELECT field, folded, arg_max(name, alias_id) AS name
    FROM os_aliases JOIN spellings USING (spelling)
    WHERE name IS NOT NULL
    GROUP BY field, folded
)
SELECT d, coalesce(os_alias.name, sent_os.folded) AS os_name,
       coalesce(osa_alias.name, sent_osa.folded) AS architecture,
       count(*) AS n_entries, coalesce(sum(count), 0)::BIGINT AS connections,
       count(DISTINCT gid) AS n_groups, count(DISTINCT [os, osa]) AS n_spellings
FROM {{flatten_handshakes}}
LEFT JOIN spellings AS sent_os ON sent_os.spelling = os
LEFT JOIN spellings AS sent_osa ON sent_osa.spelling = osa
LEFT JOIN names AS os_alias ON os_alias.field = 'os' AND os_alias.folded = sent_os.folded
LEFT JOIN names AS osa_alias ON osa_alias.field = 'osa' AND osa_alias.folded = sent_osa.folded
GROUP BY ALL
