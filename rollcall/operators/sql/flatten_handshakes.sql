-- One flat row per handshake of a catalog driver that has a time.
SELECT report_id, count, rt AS ts, d, dv, gid, os, osa, osv, p, mv AS sv,
       day(rt)::INT AS day, month(rt)::INT AS month, year(rt)::INT AS year, rt::DATE AS dt,
       landed_at
FROM {{filter_known_drivers}}
WHERE rt IS NOT NULL
