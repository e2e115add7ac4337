WITH all_rows (table_name, record) AS (
    SELECT 'patients', to_json(t) FROM patients AS t
    UNION ALL SELECT 'encounters', to_json(t) FROM encounters AS t
    UNION ALL SELECT 'treatments', to_json(t) FROM treatments AS t
    UNION ALL SELECT 'diagnoses', to_json(t) FROM diagnoses AS t
    UNION ALL SELECT 'dedup_patients', to_json(t) FROM {{dedup_patients}} AS t
    UNION ALL SELECT 'dedup_encounters', to_json(t) FROM {{dedup_encounters}} AS t
    UNION ALL SELECT 'dedup_treatments', to_json(t) FROM {{dedup_treatments}} AS t
    UNION ALL SELECT 'dedup_diagnoses', to_json(t) FROM {{dedup_diagnoses}} AS t
    UNION ALL SELECT 'clean_patients', to_json(t) FROM {{clean_patients}} AS t
    UNION ALL SELECT 'clean_encounters', to_json(t) FROM {{clean_encounters}} AS t
    UNION ALL SELECT 'clean_treatments', to_json(t) FROM {{clean_treatments}} AS t
    UNION ALL SELECT 'pivot_diagnoses', to_json(t) FROM {{pivot_diagnoses}} AS t
    UNION ALL SELECT 'preprocess_encounters', to_json(t) FROM {{preprocess_encounters}} AS t
    UNION ALL SELECT 'build_feature_table', to_json(t) FROM {{build_feature_table}} AS t
), cells AS (
    SELECT table_name, unnest(json_keys(record)) AS name, unnest(record -> '$.*') AS cell
    FROM all_rows
), texts AS (
    SELECT *, if(json_type(cell) = 'VARCHAR' AND name[-3:] <> '_at', cell ->> '$', NULL) AS text
    FROM cells
)
SELECT
    table_name,
    count(*) // count(DISTINCT name) AS n_rows,
    count(DISTINCT name)::INT AS n_columns,
    count(*) - count(cell ->> '$') AS n_nulls,
    count(*) FILTER (text = '') AS n_empty,
    coalesce(sum(length(text)), 0)::BIGINT AS n_chars
FROM texts
GROUP BY table_name
