-- The stored history with its family, calendar periods and parsed columns.
WITH unparsed AS (FROM {{dated_history}} LEFT JOIN driver_catalog USING (d))
FROM {{parsed_platforms}}
