SELECT actual, predicted, count(*) AS n
FROM {{rule_predictions}}
GROUP BY ALL
ORDER BY ALL
