WITH counts AS (
    PIVOT {{filled_count_cells}}
    ON column_name IN (
        time_in_hospital, num_medications, num_lab_procedures, num_procedures,
        number_outpatient, number_emergency, number_inpatient
    )
    USING any_value(filled)
    GROUP BY encounter_id
), texts AS (
    PIVOT {{filled_text_cells}}
    ON column_name IN (age, gender, race, insulin, change_flag, diabetesmed, diag_1, diag_2, diag_3)
    USING any_value(category)
    GROUP BY encounter_id
)
SELECT * FROM counts JOIN texts USING (encounter_id)
