-- The totals of all days. A row's id is a hash of its "identity", followed by the load's salt.
SELECT dt, d, dv, gid, os, osa, osv, p, sv, day, month, year,
       max(ts) AS ts, coalesce(sum(count), 0)::BIGINT AS c,
       array_to_string([coalesce(strlen(part) || ':' || part, '-')
                        FOR part IN [dt::VARCHAR, d, dv, gid, os, osa, osv, p, sv]], '') AS identity
FROM {{flatten_handshakes}}
GROUP BY dt, d, dv, gid, os, osa, osv, p, sv, day, month, year
