SELECT
    count(*) AS total_rows,
    count_if(target IS NULL)::BIGINT AS null_target,
    count_if(age_mid IS NULL)::BIGINT AS null_age_mid,
    count_if(diag1_grp IS NULL)::BIGINT AS null_diag1,
    count_if(diag2_grp IS NULL)::BIGINT AS null_diag2,
    count_if(diag3_grp IS NULL)::BIGINT AS null_diag3
FROM {{build_feature_table}}
