SELECT encounter_id, column_name, value::DOUBLE AS value
FROM cohort
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    time_in_hospital, num_medications, num_lab_procedures, num_procedures,
    number_outpatient, number_emergency, number_inpatient
))
