-- The entries of catalog drivers.
SELECT * FROM {{explode_entries}} WHERE d IN (SELECT d FROM driver_catalog)
