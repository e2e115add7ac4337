SELECT
    encounter_id,
    readmitted_label AS target,
    time_in_hospital, COLUMNS('^num_'), COLUMNS('^number_'),
    number_outpatient + number_emergency + number_inpatient AS utilization_total,
    if(time_in_hospital > 0, num_medications / time_in_hospital, 0) AS meds_per_day,
    if(time_in_hospital > 0, num_procedures / time_in_hospital, 0) AS procedures_per_day,
    (diabetesmed = 'Yes')::INT AS diabetesmed_flag,
    (insulin IN ('Up', 'Down', 'Steady'))::INT AS insulin_used_flag,
    (change_flag = 'Ch')::INT AS med_changed_flag,
    (number_inpatient >= 2)::INT AS high_inpatient_flag,
    (youngest + 5)::INT AS age_mid,
    gender, race, insulin, change_flag, diabetesmed,
    left(diag_1, 3) AS diag1_grp,
    left(diag_2, 3) AS diag2_grp,
    left(diag_3, 3) AS diag3_grp
FROM {{preprocess_encounters}}
LEFT JOIN range(0, 100, 10) AS brackets (youngest)
    ON age = format('[{}-{})', youngest, youngest + 10)
