WITH after_load_1 AS (
    WITH
        patients AS (FROM main.patients WHERE loaded_at < '2024-10-01 00:00:00+00'),
        encounters AS (FROM main.encounters WHERE loaded_at < '2024-10-01 00:00:00+00'),
        treatments AS (FROM main.treatments WHERE loaded_at < '2024-10-01 00:00:00+00'),
        diagnoses AS (FROM main.diagnoses WHERE loaded_at < '2024-10-01 00:00:00+00')
    SELECT * FROM {{features_by_encounter}}
), after_load_2 AS (
    WITH
        patients AS (FROM main.patients WHERE loaded_at < '2025-01-01 00:00:00+00'),
        encounters AS (FROM main.encounters WHERE loaded_at < '2025-01-01 00:00:00+00'),
        treatments AS (FROM main.treatments WHERE loaded_at < '2025-01-01 00:00:00+00'),
        diagnoses AS (FROM main.diagnoses WHERE loaded_at < '2025-01-01 00:00:00+00')
    SELECT * FROM {{features_by_encounter}}
), after_load_3 AS {{features_by_encounter}}
SELECT *, 3 AS changed_in_load FROM (FROM after_load_3 EXCEPT FROM after_load_2)
UNION ALL
SELECT *, 2 FROM (FROM after_load_3 INTERSECT FROM after_load_2 EXCEPT FROM after_load_1)
UNION ALL
SELECT *, 1 FROM (FROM after_load_3 INTERSECT FROM after_load_2 INTERSECT FROM after_load_1)
