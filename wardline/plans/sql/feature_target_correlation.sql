SELECT column_name, count(value) AS n, nullif(corr(value, target), 'NaN'::DOUBLE) AS correlation
FROM {{numeric_feature_values}}
GROUP BY column_name
