WITH delivered AS (
    SELECT * FROM {{load_raw_files}} WHERE status = 'loaded'
), with_deliveries AS (
    WITH
        patients AS (
            FROM main.patients UNION ALL BY NAME FROM delivered WHERE feed = 'patients'
        ),
        encounters AS (
            FROM main.encounters UNION ALL BY NAME FROM delivered WHERE feed = 'encounters'
        ),
        treatments AS (
            FROM main.treatments UNION ALL BY NAME FROM delivered WHERE feed = 'treatments'
        ),
        diagnoses AS (
            FROM main.diagnoses UNION ALL BY NAME FROM delivered WHERE feed = 'diagnoses'
        )
    SELECT * FROM {{features_by_encounter}}
), stored_alone AS {{features_by_encounter}}
SELECT *, 'unchanged' AS action FROM (FROM with_deliveries INTERSECT FROM stored_alone)
UNION ALL
SELECT *, if(encounter_id IN (SELECT encounter_id FROM stored_alone), 'updated', 'inserted')
FROM (FROM with_deliveries EXCEPT FROM stored_alone)
