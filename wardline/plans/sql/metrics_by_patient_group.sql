WITH matched AS (
    SELECT model_version, actual, predicted, age, gender, race
    FROM {{usable_scores}}
    JOIN {{dedup_encounters}} USING (encounter_id)
    JOIN {{clean_patients}} USING (patient_nbr)
)
SELECT
    model_version,
    attribute,
    value,
    count(*) AS n,
    coalesce(avg(actual) FILTER (predicted = 1), 0) AS precision,
    coalesce(avg(predicted) FILTER (actual = 1), 0) AS recall,
    coalesce(avg(1 - predicted) FILTER (actual = 0), 0) AS specificity
FROM matched UNPIVOT (value FOR attribute IN (age, gender, race))
GROUP BY ALL
