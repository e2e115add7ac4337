WITH classes AS (
    SELECT readmitted_label AS target, count(*) AS n FROM {{kept_encounters}} GROUP BY ALL
)
SELECT target, n, round(100 * n / (SELECT sum(n) FROM classes), 2) AS pct
FROM classes
ORDER BY target
