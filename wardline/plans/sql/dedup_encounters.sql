SELECT
    encounter_id, patient_nbr, time_in_hospital,
    number_outpatient, number_emergency, number_inpatient, readmitted_label
FROM encounters
QUALIFY row_number() OVER (
    PARTITION BY encounter_id
    ORDER BY patient_nbr NULLS LAST, time_in_hospital NULLS LAST, number_outpatient NULLS LAST,
        number_emergency NULLS LAST, number_inpatient NULLS LAST, readmitted_label NULLS LAST
) = 1
