WITH last_reports AS (
    SELECT DISTINCT ON (encounter_id) encounter_id, readmitted_label AS reported_label
    FROM encounters
    WHERE readmitted_label IS NOT NULL
    ORDER BY loaded_at DESC, readmitted_label DESC
)
SELECT readmitted_label AS used_label, reported_label, count(*) AS n
FROM {{clean_encounters}} LEFT JOIN last_reports USING (encounter_id)
WHERE encounter_id IS NOT NULL
GROUP BY ALL
