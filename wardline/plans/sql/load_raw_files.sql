SELECT
    file_id, line_no, feed, status,
    field['patient_nbr']::BIGINT AS patient_nbr,
    field['age'] AS age,
    field['gender'] AS gender,
    field['race'] AS race,
    field['encounter_id']::BIGINT AS encounter_id,
    field['time_in_hospital']::BIGINT AS time_in_hospital,
    field['number_outpatient']::BIGINT AS number_outpatient,
    field['number_emergency']::BIGINT AS number_emergency,
    field['number_inpatient']::BIGINT AS number_inpatient,
    field['readmitted_label']::BIGINT AS readmitted_label,
    field['num_medications']::BIGINT AS num_medications,
    field['num_lab_procedures']::BIGINT AS num_lab_procedures,
    field['num_procedures']::BIGINT AS num_procedures,
    field['insulin'] AS insulin,
    field['change'] AS change,
    field['diabetesmed'] AS diabetesmed,
    field['diag_seq']::BIGINT AS diag_seq,
    field['diag_code'] AS diag_code
FROM (
    SELECT *, CASE WHEN status = 'loaded' THEN map(names, fields) END AS field FROM {{judged_lines}}
)
