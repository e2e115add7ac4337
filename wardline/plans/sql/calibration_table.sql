SELECT
    model_version,
    least(floor(10 * probability), 9)::INT AS band,
    count(*) AS n,
    avg(probability) AS mean_probability,
    avg(actual) AS observed_rate
FROM {{usable_scores}}
GROUP BY ALL
