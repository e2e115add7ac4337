SELECT * EXCLUDE (encounter_id)
FROM {{features_by_encounter}}
