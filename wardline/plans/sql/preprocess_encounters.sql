SELECT
    encounter_id, patient_nbr, age, gender, race,
    time_in_hospital, COLUMNS('^num_'), COLUMNS('^number_'), readmitted_label,
    insulin, change_flag, diabetesmed,
    coalesce(COLUMNS('^diag_'), 'UNK')
FROM {{clean_encounters}}
JOIN {{clean_patients}} USING (patient_nbr)
JOIN {{clean_treatments}} USING (encounter_id)
LEFT JOIN {{pivot_diagnoses}} USING (encounter_id)
