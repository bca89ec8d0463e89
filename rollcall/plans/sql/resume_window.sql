-- The window after the high-water mark.
SELECT high_water_mark, high_water_mark::DATE + 1 AS window_start, DATE '2024-01-29' AS window_end,
       if(window_end < window_start, 0, window_end - window_start)::INT AS n_days,
       ceil(n_days / 2)::INT AS n_slices
FROM {{high_water_mark}}
