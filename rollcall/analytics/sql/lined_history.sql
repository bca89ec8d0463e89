-- The stored history with the release lines of driver and server, each as [major, minor].
SELECT *,
       split(nullif(regexp_extract(dv, '[0-9]{1,4}[.][0-9]{1,4}'), ''), '.')::INT[] AS line,
       split(nullif(regexp_extract(sv, '[0-9]{1,4}[.][0-9]{1,4}'), ''), '.')::INT[] AS sv_line
FROM {{dated_history}}
