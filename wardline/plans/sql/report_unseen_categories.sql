SELECT column_name, category, count(*) AS n, count(*) / (SELECT count(*) FROM cohort) AS share
FROM {{text_cells}} JOIN saved_categories USING (column_name)
WHERE NOT list_contains(categories, category)
GROUP BY column_name, category
