WITH feeds (feed, names) AS (
    VALUES
        ('patients', ['patient_nbr', 'age', 'gender', 'race']),
        ('encounters', [
            'encounter_id', 'patient_nbr', 'time_in_hospital',
            'number_outpatient', 'number_emergency', 'number_inpatient', 'readmitted_label'
        ]),
        ('treatments', [
            'encounter_id', 'num_medications', 'num_lab_procedures', 'num_procedures',
            'insulin', 'change', 'diabetesmed'
        ]),
        ('diagnoses', ['encounter_id', 'diag_seq', 'diag_code'])
), split AS (
    SELECT
        *,
        [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] AS fields,
        -- In every feed the integer columns come first.
        MAP {'patients': 1, 'encounters': 7, 'treatments': 4, 'diagnoses': 2}[feed] AS n_integers
    FROM landed_lines LEFT JOIN feeds USING (feed)
    WHERE line_no > 1
)
SELECT
    file_id, line_no, feed, names, fields,
    CASE
        WHEN names IS NULL THEN 'unknown_feed'
        WHEN NOT regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN 'bad_quotes'
        WHEN len(fields) <> len(names) THEN 'bad_field_count'
        WHEN list_bool_or([
            NOT regexp_full_match(field, '-?[0-9]+') OR try_cast(field AS BIGINT) IS NULL
            FOR field IN fields[:n_integers] IF field IS NOT NULL
        ]) THEN 'bad_number'
        ELSE 'loaded'
    END AS status
FROM split
