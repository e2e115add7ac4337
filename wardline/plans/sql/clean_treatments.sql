WITH stripped AS (
    SELECT
        encounter_id,
        coalesce(COLUMNS('^num_'), 0),
        regexp_replace(COLUMNS(['insulin', 'change']), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
        diabetesmed
    FROM {{dedup_treatments}}
)
SELECT
    * EXCLUDE (insulin, change, diabetesmed),
    if(insulin <> '', insulin, 'Unknown') AS insulin,
    if(change <> '', change, 'No') AS change_flag,
    if(diabetesmed::VARCHAR IN ('Yes', 'true', 'True', '1'), 'Yes', 'No') AS diabetesmed
FROM stripped
