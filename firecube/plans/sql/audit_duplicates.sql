-- Repeated keys per table (NULL equal to NULL), whole tables.
SELECT 'dim_data' AS table_name, 'duplicates' AS check_name, 'id_data' AS column_name, CAST(coalesce(sum(n - 1), 0) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(coalesce(sum(n - 1), 0) AS DOUBLE)) >= 0.0 AND (CAST(coalesce(sum(n - 1), 0) AS DOUBLE)) <= 0.0, false) AS passed FROM (SELECT id_data, count(*) AS n FROM dim_data GROUP BY ALL)
UNION ALL
SELECT 'dim_data' AS table_name, 'duplicates' AS check_name, 'date_time_iso' AS column_name, CAST(coalesce(sum(n - 1), 0) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(coalesce(sum(n - 1), 0) AS DOUBLE)) >= 0.0 AND (CAST(coalesce(sum(n - 1), 0) AS DOUBLE)) <= 0.0, false) AS passed FROM (SELECT date_time_iso, count(*) AS n FROM dim_data GROUP BY ALL)
UNION ALL
SELECT 'dim_horario_queimada' AS table_name, 'duplicates' AS check_name, 'id_horario' AS column_name, CAST(coalesce(sum(n - 1), 0) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(coalesce(sum(n - 1), 0) AS DOUBLE)) >= 0.0 AND (CAST(coalesce(sum(n - 1), 0) AS DOUBLE)) <= 0.0, false) AS passed FROM (SELECT id_horario, count(*) AS n FROM dim_horario_queimada GROUP BY ALL)
UNION ALL
SELECT 'dim_horario_clima' AS table_name, 'duplicates' AS check_name, 'id_horario' AS column_name, CAST(coalesce(sum(n - 1), 0) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(coalesce(sum(n - 1), 0) AS DOUBLE)) >= 0.0 AND (CAST(coalesce(sum(n - 1), 0) AS DOUBLE)) <= 0.0, false) AS passed FROM (SELECT id_horario, count(*) AS n FROM dim_horario_clima GROUP BY ALL)
UNION ALL
SELECT 'dim_local_clima' AS table_name, 'duplicates' AS check_name, 'id_local' AS column_name, CAST(coalesce(sum(n - 1), 0) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(coalesce(sum(n - 1), 0) AS DOUBLE)) >= 0.0 AND (CAST(coalesce(sum(n - 1), 0) AS DOUBLE)) <= 0.0, false) AS passed FROM (SELECT id_local, count(*) AS n FROM dim_local_clima GROUP BY ALL)
UNION ALL
SELECT 'dim_local_clima' AS table_name, 'duplicates' AS check_name, 'id_municipio,sigla_uf' AS column_name, CAST(coalesce(sum(n - 1), 0) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(coalesce(sum(n - 1), 0) AS DOUBLE)) >= 0.0 AND (CAST(coalesce(sum(n - 1), 0) AS DOUBLE)) <= 0.0, false) AS passed FROM (SELECT id_municipio, sigla_uf, count(*) AS n FROM dim_local_clima GROUP BY ALL)
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'duplicates' AS check_name, 'id_local' AS column_name, CAST(coalesce(sum(n - 1), 0) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(coalesce(sum(n - 1), 0) AS DOUBLE)) >= 0.0 AND (CAST(coalesce(sum(n - 1), 0) AS DOUBLE)) <= 0.0, false) AS passed FROM (SELECT id_local, count(*) AS n FROM dim_local_queimada GROUP BY ALL)
UNION ALL
SELECT 'fct_clima' AS table_name, 'duplicates' AS check_name, 'id_data,id_local,id_horario' AS column_name, CAST(coalesce(sum(n - 1), 0) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(coalesce(sum(n - 1), 0) AS DOUBLE)) >= 0.0 AND (CAST(coalesce(sum(n - 1), 0) AS DOUBLE)) <= 0.0, false) AS passed FROM (SELECT id_data, id_local, id_horario, count(*) AS n FROM fct_clima GROUP BY ALL)
UNION ALL
SELECT 'fct_queimada' AS table_name, 'duplicate_share' AS check_name, 'id_data,id_local,id_horario' AS column_name, CAST(CASE WHEN coalesce(sum(n), 0) > 0 THEN coalesce(sum(n - 1), 0) / sum(n) ELSE 0.0 END AS DOUBLE) AS observed, '<= 0.005' AS threshold, coalesce((CAST(CASE WHEN coalesce(sum(n), 0) > 0 THEN coalesce(sum(n - 1), 0) / sum(n) ELSE 0.0 END AS DOUBLE)) <= 0.005, false) AS passed FROM (SELECT id_data, id_local, id_horario, count(*) AS n FROM fct_queimada GROUP BY ALL)
