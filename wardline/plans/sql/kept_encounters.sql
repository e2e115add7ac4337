SELECT *, number_outpatient + number_emergency + number_inpatient AS utilization_total
FROM {{clean_encounters}}
SEMI JOIN patients USING (patient_nbr)
SEMI JOIN treatments USING (encounter_id)
