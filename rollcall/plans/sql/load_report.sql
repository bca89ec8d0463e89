-- The rows and connections of each two-day slice.
WITH slices AS (
    SELECT n::INT + 1 AS slice_no, DATE '2024-01-29' - 2 * n::INT AS slice_end,
           greatest(slice_end - 2, DATE '2023-12-13') AS slice_start
    FROM range(24) AS numbers(n)
)
SELECT slice_no, slice_start, slice_end, count(dt) AS rows_loaded,
       coalesce(sum(c), 0)::BIGINT AS connections, count(dt) = 0 AS is_empty
FROM slices LEFT JOIN {{daily_totals}} ON dt >= slice_start AND dt < slice_end
GROUP BY ALL
