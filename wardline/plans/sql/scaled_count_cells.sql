SELECT encounter_id, column_name, (filled - mean) / if(std = 0, 1, std) AS value
FROM {{filled_count_cells}} JOIN {{fit_count_statistics}} USING (column_name)
