WITH rules AS (
    SELECT
        (1 + i // 70)::INT AS min_utilization,
        (1 + i // 14 % 5)::INT AS min_inpatient,
        (1 + i % 14)::INT AS min_stay
    FROM range(12 * 5 * 14) AS grid (i)
), kept AS {{kept_encounters}}, cells AS (
    SELECT
        min_utilization, min_inpatient, min_stay,
        count(*) FILTER (readmitted_label = 1) AS tp,
        count(*) FILTER (readmitted_label = 0) AS fp
    FROM rules
    LEFT JOIN kept ON utilization_total >= min_utilization
        OR number_inpatient >= min_inpatient
        OR time_in_hospital >= min_stay
    GROUP BY ALL
), all_cells AS (
    SELECT
        min_utilization, min_inpatient, min_stay, tp,
        (SELECT count(*) FROM kept WHERE readmitted_label = 0) - fp AS tn,
        fp,
        (SELECT count(*) FROM kept WHERE readmitted_label = 1) - tp AS fn
    FROM cells
)
SELECT
    *,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    row_number() OVER (
        ORDER BY f1 DESC NULLS LAST, min_utilization, min_inpatient, min_stay
    ) = 1 AS is_best
FROM all_cells
