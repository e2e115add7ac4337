SELECT
    encounter_id,
    any_value(diag_code) FILTER (diag_seq = 1) AS diag_1,
    any_value(diag_code) FILTER (diag_seq = 2) AS diag_2,
    any_value(diag_code) FILTER (diag_seq = 3) AS diag_3
FROM {{dedup_diagnoses}}
GROUP BY encounter_id
