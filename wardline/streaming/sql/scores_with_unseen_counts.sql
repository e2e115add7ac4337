WITH unseen AS (
    SELECT
        encounter_id,
        count_if(NOT list_contains(categories, coalesce(category, fill)))::INT AS n_unseen
    FROM {{text_cells}} JOIN saved_categories USING (column_name)
    GROUP BY encounter_id
)
SELECT * FROM {{score_with_saved_model}} JOIN unseen USING (encounter_id)
