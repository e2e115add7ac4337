WITH points AS (
    SELECT model_version, threshold, tp, fp, max(tp) OVER (PARTITION BY model_version) - tp AS fn
    FROM {{roc_pr_curve}}
)
SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1
FROM points
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold DESC) = 1
