-- Every report, except those of old days that the history holds.
SELECT report_id, rt, gid, mv, landed_at, rt::DATE AS dt, len(entries)::INT AS n_entries,
       coalesce(list_sum([entry.count FOR entry IN entries]), 0)::BIGINT AS connections
FROM {{scan_telemetry}} AS reports
WHERE NOT EXISTS (
    FROM {{dated_history}} AS loaded
    WHERE loaded.dt = reports.rt::DATE AND loaded.dt < DATE '2023-12-21'
)
