WITH scored AS (
    SELECT target, 1 / (1 + exp(-logit)) AS probability, if(target = 1, -logit, logit) AS miss
    FROM cohort JOIN {{saved_model_logits}} USING (encounter_id)
    WHERE target IN (0, 1)
), ranked AS (
    SELECT
        *,
        (rank() OVER upwards + count(*) OVER upwards) / 2 AS middle_rank,
        avg(target) OVER (ORDER BY probability DESC) AS share
    FROM scored
    WINDOW upwards AS (ORDER BY probability)
)
SELECT
    count(*) FILTER (target = 0 AND probability < 0.5) AS tn,
    count(*) FILTER (target = 0 AND probability >= 0.5) AS fp,
    count(*) FILTER (target = 1 AND probability < 0.5) AS fn,
    count(*) FILTER (target = 1 AND probability >= 0.5) AS tp,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    tn / greatest(tn + fp, 1) AS specificity,
    (recall + specificity) / greatest(count(DISTINCT target), 1) AS balanced_accuracy,
    (avg(middle_rank) FILTER (target = 1) - (tp + fn + 1) / 2) / nullif(tn + fp, 0) AS roc_auc,
    coalesce(avg(share) FILTER (target = 1), 0) AS pr_auc,
    avg(if(miss > 40, miss, ln(1 + exp(miss)))) AS loss
FROM ranked
