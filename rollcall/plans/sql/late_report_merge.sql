-- One full load, with the part of each row that landed late.
SELECT dt, d, dv, gid, os, osa, osv, p, sv, max(ts) AS ts, coalesce(sum(count), 0)::BIGINT AS c,
       coalesce(sum(count) FILTER (is_late), 0)::BIGINT AS late_c,
       CASE WHEN bool_and(is_late) THEN 'inserted' WHEN bool_or(is_late) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (SELECT *, coalesce(landed_at::DATE > dt, false) AS is_late FROM {{flatten_handshakes}})
GROUP BY ALL
