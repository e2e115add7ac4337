WITH raw_rows (table_name, key_id, diag_seq, version) AS (
    SELECT 'patients', patient_nbr, NULL::BIGINT, json_array(age, gender, race) FROM patients
    UNION ALL
    SELECT 'encounters', encounter_id, NULL, json_array(
        patient_nbr, time_in_hospital,
        number_outpatient, number_emergency, number_inpatient, readmitted_label
    ) FROM encounters
    UNION ALL
    SELECT 'treatments', encounter_id, NULL, json_array(
        num_medications, num_lab_procedures, num_procedures, insulin, change, diabetesmed
    ) FROM treatments
    UNION ALL
    SELECT 'diagnoses', encounter_id, diag_seq, json_array(diag_code) FROM diagnoses
)
SELECT table_name, key_id, diag_seq, count(*) AS n_rows, count(DISTINCT version) AS n_versions
FROM raw_rows
GROUP BY ALL
HAVING n_rows > 1
