WITH flagged AS (
    SELECT
        encounter_id,
        patient_nbr,
        NOT EXISTS (FROM patients WHERE patient_nbr = stay.patient_nbr) AS no_patient,
        NOT EXISTS (FROM treatments WHERE encounter_id = stay.encounter_id) AS no_treatment
    FROM {{dedup_encounters}} AS stay
)
SELECT * FROM flagged WHERE no_patient OR no_treatment
