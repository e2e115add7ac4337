SELECT
    column_name,
    category,
    (row_number() OVER (ORDER BY column_no, category) - 1)::INT AS slot
FROM {{fit_category_vocabulary}} JOIN {{input_columns}} USING (column_name)
