-- The connections of each key in the load window.
SELECT * EXCLUDE (_id, ts) FROM {{assign_row_id}}
