SELECT grouping(d, os, osa)::INT AS rolled_up, d, os, osa, count(*) AS n_entries,
       coalesce(sum(count), 0)::BIGINT AS connections, count(DISTINCT gid) AS n_groups
FROM {{flatten_handshakes}}
GROUP BY CUBE (d, os, osa)
HAVING n_entries > 0
