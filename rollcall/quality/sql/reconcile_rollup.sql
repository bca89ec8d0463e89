WITH kept AS (SELECT dt, gid, d, sum(c)::BIGINT AS stored_c FROM {{dated_history}} GROUP BY ALL),
raw AS (SELECT dt, gid, d, sum(c)::BIGINT AS raw_c FROM {{daily_totals}} GROUP BY ALL)
SELECT coalesce(kept.dt, raw.dt) AS dt, coalesce(kept.gid, raw.gid) AS gid,
       coalesce(kept.d, raw.d) AS d, stored_c, raw_c,
       coalesce(raw_c, 0) - coalesce(stored_c, 0) AS difference,
       CASE WHEN raw.d IS NULL THEN 'only_stored' WHEN kept.d IS NULL THEN 'only_raw'
            WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS status
FROM kept FULL JOIN raw
    ON kept.dt = raw.dt AND kept.d = raw.d AND kept.gid IS NOT DISTINCT FROM raw.gid
WHERE coalesce(kept.dt, raw.dt) BETWEEN DATE '2023-12-18' AND DATE '2023-12-24'
