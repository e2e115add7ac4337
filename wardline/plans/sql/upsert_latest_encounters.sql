WITH ranked AS (
    SELECT
        * EXCLUDE (discharged_at),
        [
            patient_nbr, time_in_hospital,
            number_outpatient, number_emergency, number_inpatient, readmitted_label
        ] AS version,
        row_number() OVER (
            PARTITION BY encounter_id
            ORDER BY loaded_at DESC, patient_nbr NULLS LAST, time_in_hospital NULLS LAST,
                number_outpatient NULLS LAST, number_emergency NULLS LAST,
                number_inpatient NULLS LAST, readmitted_label NULLS LAST
        ) AS place
    FROM encounters
    WHERE encounter_id IS NOT NULL
), first_table AS (
    SELECT encounter_id, arg_min(version, place) AS first_version
    FROM ranked
    WHERE loaded_at < '2024-10-01 00:00:00+00'
    GROUP BY encounter_id
)
SELECT
    ranked.* EXCLUDE (version, place),
    CASE
        WHEN first_version IS NULL THEN 'inserted'
        WHEN first_version IS DISTINCT FROM version THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM ranked LEFT JOIN first_table USING (encounter_id)
WHERE place = 1
