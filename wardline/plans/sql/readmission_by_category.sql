SELECT
    column_name,
    category,
    count(*) AS n,
    count(*) FILTER (target = 1) AS n_positive,
    n_positive / n AS rate
FROM {{build_feature_table}}
UNPIVOT (category FOR column_name IN (
    gender, race, insulin, change_flag, diabetesmed, diag1_grp, diag2_grp, diag3_grp
))
GROUP BY column_name, category
