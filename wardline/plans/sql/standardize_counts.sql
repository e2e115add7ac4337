SELECT *
FROM {{scaled_count_cells}}
PIVOT (any_value(value) FOR column_name IN (
    time_in_hospital, num_medications, num_lab_procedures, num_procedures,
    number_outpatient, number_emergency, number_inpatient
))
