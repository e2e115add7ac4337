SELECT
    encounter_id,
    min(diag_code) FILTER (diag_seq = 1) AS diag_1,
    min(diag_code) FILTER (diag_seq = 2) AS diag_2,
    min(diag_code) FILTER (diag_seq = 3) AS diag_3,
    count(*) AS n_rows
FROM diagnoses
GROUP BY encounter_id
