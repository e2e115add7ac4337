WITH ranked AS (
    SELECT *, avg(actual) OVER (PARTITION BY model_version ORDER BY probability DESC) AS share
    FROM {{usable_scores}}
)
SELECT
    model_version,
    count(*) FILTER (actual = 1) AS n_positive,
    coalesce(avg(share) FILTER (actual = 1), 0) AS pr_auc
FROM ranked
GROUP BY model_version
