SELECT
    column_name,
    count(*) - count(value) AS n_missing,
    median(value) AS median,
    avg(filled) AS mean,
    stddev_pop(filled) AS std
FROM {{filled_count_cells}}
GROUP BY column_name
