WITH both_sides AS (
    SELECT true AS in_cohort, COLUMNS(*)::VARCHAR FROM cohort
    UNION ALL BY NAME
    SELECT false AS in_cohort, COLUMNS(*)::VARCHAR
    FROM (
        SELECT * REPLACE (
            left(diag_1, 3) AS diag_1, left(diag_2, 3) AS diag_2, left(diag_3, 3) AS diag_3
        )
        FROM {{preprocess_encounters}}
    )
), bins AS (
    SELECT column_name, count(*) FILTER (in_cohort) AS a, count(*) FILTER (NOT in_cohort) AS b
    FROM (UNPIVOT both_sides ON COLUMNS(* EXCLUDE in_cohort) INTO NAME column_name VALUE bin)
    WHERE bin <> ''
    GROUP BY column_name, bin
), shares AS (
    SELECT
        *,
        (a + 0.5) / sum(a + 0.5) OVER one_input AS p,
        (b + 0.5) / sum(b + 0.5) OVER one_input AS q
    FROM bins
    WINDOW one_input AS (PARTITION BY column_name)
)
SELECT
    column_name,
    coalesce(sum(a), 0)::BIGINT AS n_cohort,
    coalesce(sum(b), 0)::BIGINT AS n_current,
    count(a) AS n_bins,
    CASE WHEN least(n_cohort, n_current) > 0 THEN sum((p - q) * ln(p / q)) END AS psi
FROM {{input_columns}} LEFT JOIN shares USING (column_name)
GROUP BY column_name
