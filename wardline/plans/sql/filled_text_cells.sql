WITH fills AS (
    SELECT column_name, category AS fill FROM {{fit_category_vocabulary}} WHERE is_fill
)
SELECT encounter_id, column_name, coalesce(category, fill) AS category
FROM {{text_cells}} LEFT JOIN fills USING (column_name)
