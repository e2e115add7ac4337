SELECT
    encounter_id,
    readmitted_label AS actual,
    utilization_total,
    (utilization_total >= 6 OR number_inpatient >= 2 OR time_in_hospital >= 8)::INT AS predicted
FROM {{kept_encounters}}
