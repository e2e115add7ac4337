SELECT
    *,
    median(value) OVER (PARTITION BY column_name) AS median,
    coalesce(value, median) AS filled
FROM {{count_cells}}
