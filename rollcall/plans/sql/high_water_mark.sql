SELECT max(ts) AS high_water_mark FROM {{scan_rollup}}
