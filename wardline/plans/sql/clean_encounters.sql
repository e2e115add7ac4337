SELECT
    encounter_id,
    patient_nbr,
    coalesce(COLUMNS(* EXCLUDE (encounter_id, patient_nbr)), 0)
FROM {{dedup_encounters}}
