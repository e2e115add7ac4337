SELECT DISTINCT
    model_version,
    probability AS threshold,
    (sum(actual) OVER downwards)::BIGINT AS tp,
    (sum(1 - actual) OVER downwards)::BIGINT AS fp,
    tp / (tp + fp) AS precision,
    tp / greatest(sum(actual) OVER model, 1) AS recall,
    fp / greatest(sum(1 - actual) OVER model, 1) AS false_positive_rate
FROM {{usable_scores}}
WINDOW
    model AS (PARTITION BY model_version),
    downwards AS (PARTITION BY model_version ORDER BY probability DESC)
