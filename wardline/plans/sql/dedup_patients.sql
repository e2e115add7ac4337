SELECT patient_nbr, age, gender, race
FROM patients
QUALIFY row_number() OVER (
    PARTITION BY patient_nbr ORDER BY age NULLS LAST, gender NULLS LAST, race NULLS LAST
) = 1
