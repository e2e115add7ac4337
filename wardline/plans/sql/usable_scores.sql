SELECT *, (probability >= 0.5)::INT AS predicted
FROM score_log
WHERE actual IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
