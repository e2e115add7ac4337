SELECT encounter_id, column_name, nullif(category, '') AS category
FROM cohort
UNPIVOT INCLUDE NULLS (category FOR column_name IN (
    age, gender, race, insulin, change_flag, diabetesmed, diag_1, diag_2, diag_3
))
