WITH numbers AS (
    SELECT
        encounter_id,
        column_name,
        (dense_rank() OVER (ORDER BY column_no) - 1)::INT AS slot,
        value
    FROM {{scaled_count_cells}} JOIN {{input_columns}} USING (column_name)
    WHERE value IS NOT NULL
)
SELECT * FROM numbers
UNION ALL
SELECT encounter_id, column_name, slot + (SELECT count(DISTINCT slot) FROM numbers)::INT, 1
FROM {{filled_text_cells}} JOIN {{indicator_slots}} USING (column_name, category)
