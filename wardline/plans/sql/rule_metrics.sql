SELECT
    count_if((actual, predicted) = (1, 1))::BIGINT AS tp,
    count_if((actual, predicted) = (0, 0))::BIGINT AS tn,
    count_if((actual, predicted) = (0, 1))::BIGINT AS fp,
    count_if((actual, predicted) = (1, 0))::BIGINT AS fn,
    round(tp / nullif(tp + fp, 0), 4) AS precision,
    round(tp / nullif(tp + fn, 0), 4) AS recall,
    round(2 * tp / nullif(2 * tp + fp + fn, 0), 4) AS f1
FROM {{rule_predictions}}
