SELECT
    table_name,
    column_name,
    count(*) AS n_rows,
    count(*) - count(value) AS n_null,
    count(*) FILTER (regexp_full_match(value, '[\s\v\x85\pZ]*')) AS n_blank
FROM {{raw_cells}}
GROUP BY ALL
