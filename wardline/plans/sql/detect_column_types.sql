WITH cells AS (
    SELECT file_id, feed, unnest(names) AS column_name, unnest(fields) AS field
    FROM {{judged_lines}}
    WHERE status IN ('loaded', 'bad_number')
)
SELECT
    file_id, feed, column_name,
    count(field) AS n_values,
    CASE
        WHEN n_values = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(field, '-?[0-9]+'))
            AND count(try_cast(field AS BIGINT)) = n_values THEN 'integer'
        WHEN bool_and(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
        WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS detected_type
FROM cells
GROUP BY file_id, feed, column_name
