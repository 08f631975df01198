-- Dangling and NULL foreign keys of facts and bridges.
SELECT 'fct_queimada' AS table_name, 'dangling_fk' AS check_name, 'id_data' AS column_name, CAST(count(*) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) AS DOUBLE)) >= 0.0 AND (CAST(count(*) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_queimada WHERE id_data IS NOT NULL AND id_data NOT IN (SELECT id_data FROM dim_data WHERE id_data IS NOT NULL)
UNION ALL
SELECT 'fct_queimada' AS table_name, 'null_fk' AS check_name, 'id_data' AS column_name, CAST(count(*) FILTER (WHERE id_data IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_data IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_data IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'dangling_fk' AS check_name, 'id_local' AS column_name, CAST(count(*) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) AS DOUBLE)) >= 0.0 AND (CAST(count(*) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_queimada WHERE id_local IS NOT NULL AND id_local NOT IN (SELECT id_local FROM dim_local_queimada WHERE id_local IS NOT NULL)
UNION ALL
SELECT 'fct_queimada' AS table_name, 'null_fk' AS check_name, 'id_local' AS column_name, CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'dangling_fk' AS check_name, 'id_horario' AS column_name, CAST(count(*) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) AS DOUBLE)) >= 0.0 AND (CAST(count(*) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_queimada WHERE id_horario IS NOT NULL AND id_horario NOT IN (SELECT id_horario FROM dim_horario_queimada WHERE id_horario IS NOT NULL)
UNION ALL
SELECT 'fct_queimada' AS table_name, 'null_fk' AS check_name, 'id_horario' AS column_name, CAST(count(*) FILTER (WHERE id_horario IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_horario IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_horario IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_queimada
UNION ALL
SELECT 'fct_clima' AS table_name, 'dangling_fk' AS check_name, 'id_data' AS column_name, CAST(count(*) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) AS DOUBLE)) >= 0.0 AND (CAST(count(*) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima WHERE id_data IS NOT NULL AND id_data NOT IN (SELECT id_data FROM dim_data WHERE id_data IS NOT NULL)
UNION ALL
SELECT 'fct_clima' AS table_name, 'null_fk' AS check_name, 'id_data' AS column_name, CAST(count(*) FILTER (WHERE id_data IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_data IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_data IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'dangling_fk' AS check_name, 'id_local' AS column_name, CAST(count(*) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) AS DOUBLE)) >= 0.0 AND (CAST(count(*) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima WHERE id_local IS NOT NULL AND id_local NOT IN (SELECT id_local FROM dim_local_clima WHERE id_local IS NOT NULL)
UNION ALL
SELECT 'fct_clima' AS table_name, 'null_fk' AS check_name, 'id_local' AS column_name, CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'dangling_fk' AS check_name, 'id_horario' AS column_name, CAST(count(*) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) AS DOUBLE)) >= 0.0 AND (CAST(count(*) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima WHERE id_horario IS NOT NULL AND id_horario NOT IN (SELECT id_horario FROM dim_horario_clima WHERE id_horario IS NOT NULL)
UNION ALL
SELECT 'fct_clima' AS table_name, 'null_fk' AS check_name, 'id_horario' AS column_name, CAST(count(*) FILTER (WHERE id_horario IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_horario IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_horario IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'dangling_fk' AS check_name, 'id_local_clima' AS column_name, CAST(count(*) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) AS DOUBLE)) >= 0.0 AND (CAST(count(*) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_queimada WHERE id_local_clima IS NOT NULL AND id_local_clima NOT IN (SELECT id_local FROM dim_local_clima WHERE id_local IS NOT NULL)
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'null_fk' AS check_name, 'id_local_clima' AS column_name, CAST(count(*) FILTER (WHERE id_local_clima IS NULL) AS DOUBLE) AS observed, 'any' AS threshold, true AS passed FROM dim_local_queimada
UNION ALL
SELECT 'dim_horario_queimada' AS table_name, 'dangling_fk' AS check_name, 'id_horario_clima' AS column_name, CAST(count(*) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) AS DOUBLE)) >= 0.0 AND (CAST(count(*) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_horario_queimada WHERE id_horario_clima IS NOT NULL AND id_horario_clima NOT IN (SELECT id_horario FROM dim_horario_clima WHERE id_horario IS NOT NULL)
UNION ALL
SELECT 'dim_horario_queimada' AS table_name, 'null_fk' AS check_name, 'id_horario_clima' AS column_name, CAST(count(*) FILTER (WHERE id_horario_clima IS NULL) AS DOUBLE) AS observed, 'any' AS threshold, true AS passed FROM dim_horario_queimada
