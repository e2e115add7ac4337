WITH balance AS (
    SELECT
        count_if(target = 0)::BIGINT AS n_class_0,
        count_if(target = 1)::BIGINT AS n_class_1,
        round(100 * n_class_1 / count(*), 2) AS pct_class_1
    FROM {{build_feature_table}}
)
SELECT duplicates.*, missing.* EXCLUDE (total_rows), balance.*, rule.*
FROM {{check_duplicates}} AS duplicates
POSITIONAL JOIN {{check_nulls}} AS missing
POSITIONAL JOIN balance
POSITIONAL JOIN {{rule_metrics}} AS rule
