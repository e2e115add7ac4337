SELECT 'patients' AS table_name, *
FROM (SELECT COLUMNS(* EXCLUDE (loaded_at))::VARCHAR FROM patients)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'encounters', *
FROM (SELECT COLUMNS(* EXCLUDE (discharged_at, loaded_at))::VARCHAR FROM encounters)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'treatments', *
FROM (SELECT COLUMNS(* EXCLUDE (loaded_at))::VARCHAR FROM treatments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'diagnoses', *
FROM (SELECT COLUMNS(* EXCLUDE (loaded_at))::VARCHAR FROM diagnoses)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
