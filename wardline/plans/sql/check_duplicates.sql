SELECT count(*) AS total_rows, count(DISTINCT features) AS distinct_rows
FROM {{build_feature_table}} AS features
