WITH members AS (
    SELECT
        encounter_id,
        target,
        struct_pack(*COLUMNS(* EXCLUDE (encounter_id, target))) AS features
    FROM {{features_by_encounter}}
)
SELECT
    encounter_id,
    target,
    min(encounter_id) OVER alike AS first_encounter_id,
    count(*) OVER alike AS group_size,
    count(DISTINCT target) OVER alike > 1 AS labels_differ
FROM members
WINDOW alike AS (PARTITION BY features)
QUALIFY group_size > 1
