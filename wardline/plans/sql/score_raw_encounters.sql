WITH cohort AS (
    SELECT * EXCLUDE (diag_1, diag_2, diag_3), left(COLUMNS('^diag_'), 3)
    FROM {{preprocess_encounters}}
)
SELECT encounter_id, patient_nbr, probability, predicted
FROM cohort JOIN {{score_with_saved_model}} USING (encounter_id)
