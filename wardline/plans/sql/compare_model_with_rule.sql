WITH verdicts AS (
    SELECT
        model_version,
        actual,
        predicted AS model,
        (
            number_outpatient + number_emergency + number_inpatient >= 6
            OR number_inpatient >= 2
            OR time_in_hospital >= 8
        )::INT AS rule
    FROM {{usable_scores}} JOIN {{clean_encounters}} USING (encounter_id)
)
SELECT
    model_version,
    count(*) FILTER (model = actual AND rule = actual) AS both_right,
    count(*) FILTER (model = actual AND rule <> actual) AS only_model_right,
    count(*) FILTER (model <> actual AND rule = actual) AS only_rule_right,
    count(*) FILTER (model <> actual AND rule <> actual) AS both_wrong,
    2 * sum(model * actual) / greatest(sum(model + actual), 1) AS model_f1,
    2 * sum(rule * actual) / greatest(sum(rule + actual), 1) AS rule_f1
FROM verdicts
GROUP BY model_version
