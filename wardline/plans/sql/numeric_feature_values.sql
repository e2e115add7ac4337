WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (
        gender, race, insulin, change_flag, diabetesmed, diag1_grp, diag2_grp, diag3_grp
    ))::DOUBLE
    FROM {{build_feature_table}}
)
SELECT *
FROM numbers
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (target))))
