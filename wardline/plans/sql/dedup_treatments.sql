SELECT
    encounter_id, num_medications, num_lab_procedures, num_procedures, insulin, change, diabetesmed
FROM treatments
QUALIFY row_number() OVER (
    PARTITION BY encounter_id
    ORDER BY num_medications NULLS LAST, num_lab_procedures NULLS LAST, num_procedures NULLS LAST,
        insulin NULLS LAST, change NULLS LAST, diabetesmed NULLS LAST
) = 1
