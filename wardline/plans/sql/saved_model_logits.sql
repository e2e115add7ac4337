WITH first_layer AS (
    SELECT
        encounter_id,
        unit_no,
        greatest(bias::DOUBLE + fsum(weights[slot + 1]::DOUBLE * value), 0) AS output
    FROM {{apply_saved_preprocessor}} JOIN saved_weights ON layer = 1
    GROUP BY encounter_id, unit_no, bias
), second_layer AS (
    SELECT
        encounter_id,
        unit_no,
        greatest(bias::DOUBLE + list_dot_product(weights::DOUBLE[], inputs), 0) AS output
    FROM (SELECT encounter_id, list(output ORDER BY unit_no) AS inputs FROM first_layer GROUP BY 1)
    JOIN saved_weights ON layer = 2
)
SELECT encounter_id, bias::DOUBLE + list_dot_product(weights::DOUBLE[], inputs) AS logit
FROM (SELECT encounter_id, list(output ORDER BY unit_no) AS inputs FROM second_layer GROUP BY 1)
JOIN saved_weights ON layer = 3
