-- What each of four runs sees, less the days that the runs before it loaded.
WITH runs(loaded_on) AS (
    VALUES (DATE '2023-12-25'), (DATE '2024-01-01'), (DATE '2024-01-02'), (DATE '2024-01-29')
),
seen AS (
    SELECT d, dv, gid, os, osa, p, sv, dt, max(ts) AS ts, coalesce(sum(count), 0)::BIGINT AS c,
           loaded_on
    FROM {{flatten_handshakes}} JOIN runs ON coalesce(landed_at, ts) < loaded_on AND dt < loaded_on
    GROUP BY d, dv, gid, os, osa, osv, p, sv, dt, loaded_on
)
FROM seen
WHERE dt > ALL (SELECT DISTINCT dt FROM seen AS earlier WHERE earlier.loaded_on < seen.loaded_on)
