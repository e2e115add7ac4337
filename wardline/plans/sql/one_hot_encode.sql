WITH slots AS {{indicator_slots}}
SELECT
    encounter_id,
    (SELECT count(*) FROM slots)::INT AS width,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots
FROM {{filled_text_cells}} LEFT JOIN slots USING (column_name, category)
GROUP BY encounter_id
