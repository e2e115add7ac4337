SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
FROM (
    SELECT [
        'time_in_hospital', 'num_medications', 'num_lab_procedures', 'num_procedures',
        'number_outpatient', 'number_emergency', 'number_inpatient',
        'age', 'gender', 'race', 'insulin', 'change_flag', 'diabetesmed',
        'diag_1', 'diag_2', 'diag_3'
    ] AS names
)
