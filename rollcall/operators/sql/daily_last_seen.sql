-- The latest time of each key in the load window.
SELECT * EXCLUDE (_id, c) FROM {{assign_row_id}}
