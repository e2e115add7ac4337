SELECT
    column_name,
    category,
    (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS category_no,
    count(*) AS n,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) = 1 AS is_fill
FROM {{text_cells}}
WHERE category IS NOT NULL
GROUP BY column_name, category
