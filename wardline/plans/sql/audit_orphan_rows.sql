WITH links (from_table, to_table, id) AS (
    SELECT 'encounters', 'patients', patient_nbr FROM encounters
    UNION ALL SELECT 'encounters', 'treatments', encounter_id FROM encounters
    UNION ALL SELECT 'encounters', 'diagnoses', encounter_id FROM encounters
    UNION ALL SELECT 'patients', 'encounters', patient_nbr FROM patients
    UNION ALL SELECT 'treatments', 'encounters', encounter_id FROM treatments
    UNION ALL SELECT 'diagnoses', 'encounters', encounter_id FROM diagnoses
), flagged AS (
    SELECT *, NOT EXISTS (
        FROM links AS back
        WHERE back.id = link.id
            AND back.from_table = link.to_table
            AND back.to_table = link.from_table
    ) AS is_alone
    FROM links AS link
)
SELECT
    from_table,
    to_table,
    count(*) AS n_rows,
    count(*) - count(id) AS n_null_keys,
    count(id) FILTER (is_alone) AS n_unmatched_rows,
    count(DISTINCT id) FILTER (is_alone) AS n_unmatched_keys
FROM flagged
GROUP BY ALL
