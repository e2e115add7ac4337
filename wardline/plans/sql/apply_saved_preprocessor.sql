SELECT
    encounter_id,
    column_name,
    slot,
    (coalesce(value, fill) - center) / if(spread = 0, 1, spread) AS value
FROM {{count_cells}} JOIN saved_scaling USING (column_name)
UNION ALL
SELECT
    encounter_id,
    column_name,
    first_slot + list_position(categories, coalesce(category, fill)) - 1 AS slot,
    1
FROM {{text_cells}} JOIN saved_categories USING (column_name)
WHERE slot IS NOT NULL
