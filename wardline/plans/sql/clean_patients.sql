WITH stripped AS (
    SELECT
        patient_nbr,
        regexp_replace(
            COLUMNS(['age', 'gender', 'race']), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        )
    FROM {{dedup_patients}}
)
SELECT
    patient_nbr,
    coalesce(nullif(age, ''), 'Unknown') AS age,
    coalesce(nullif(gender, ''), 'Unknown') AS gender,
    coalesce(nullif(race, ''), 'Unknown') AS race
FROM stripped
