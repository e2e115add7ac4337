SELECT encounter_id, diag_seq, diag_code
FROM diagnoses
QUALIFY row_number() OVER (PARTITION BY encounter_id, diag_seq ORDER BY diag_code NULLS LAST) = 1
