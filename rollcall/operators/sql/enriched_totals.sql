-- The totals of all days with their parsed columns.
WITH unparsed AS (FROM {{daily_totals}} JOIN driver_catalog USING (d))
SELECT * EXCLUDE (family) FROM {{parsed_platforms}}
