SELECT
    model_version,
    count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
    count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
    count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
    count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    tn / greatest(tn + fp, 1) AS specificity,
    (recall + specificity) / count(DISTINCT actual) AS balanced_accuracy
FROM {{usable_scores}}
GROUP BY model_version
