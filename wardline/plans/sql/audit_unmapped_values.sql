WITH spellings AS (
    SELECT
        column_name,
        if(
            column_name = 'diabetesmed',
            value,
            regexp_replace(value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
        ) AS value
    FROM {{raw_cells}}
), recognised (column_name, known) AS (
    VALUES
        ('age', [format('[{}-{})', start, start + 10) FOR start IN range(0, 100, 10)]),
        ('insulin', ['Up', 'Down', 'Steady', 'No']),
        ('change', ['Ch', 'No']),
        ('diabetesmed', ['Yes', 'true', 'True', '1', 'No', 'false', 'False', '0'])
)
SELECT column_name, value, count(*) AS n
FROM spellings JOIN recognised USING (column_name)
WHERE value <> '' AND NOT list_contains(known, value)
GROUP BY ALL
