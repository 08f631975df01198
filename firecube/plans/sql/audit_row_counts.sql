-- Row count of each warehouse table against its limits.
SELECT 'dim_data' AS table_name, 'row_count' AS check_name, '*' AS column_name, CAST(count(*) AS DOUBLE) AS observed, 'any' AS threshold, true AS passed FROM dim_data
UNION ALL
SELECT 'dim_horario_clima' AS table_name, 'row_count' AS check_name, '*' AS column_name, CAST(count(*) AS DOUBLE) AS observed, '= 24' AS threshold, coalesce((CAST(count(*) AS DOUBLE)) >= 24.0 AND (CAST(count(*) AS DOUBLE)) <= 24.0, false) AS passed FROM dim_horario_clima
UNION ALL
SELECT 'dim_horario_queimada' AS table_name, 'row_count' AS check_name, '*' AS column_name, CAST(count(*) AS DOUBLE) AS observed, '= 1440' AS threshold, coalesce((CAST(count(*) AS DOUBLE)) >= 1440.0 AND (CAST(count(*) AS DOUBLE)) <= 1440.0, false) AS passed FROM dim_horario_queimada
UNION ALL
SELECT 'dim_local_clima' AS table_name, 'row_count' AS check_name, '*' AS column_name, CAST(count(*) AS DOUBLE) AS observed, 'between 10 and 100000' AS threshold, coalesce((CAST(count(*) AS DOUBLE)) >= 10.0 AND (CAST(count(*) AS DOUBLE)) <= 100000.0, false) AS passed FROM dim_local_clima
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'row_count' AS check_name, '*' AS column_name, CAST(count(*) AS DOUBLE) AS observed, 'between 1000 and 20000000' AS threshold, coalesce((CAST(count(*) AS DOUBLE)) >= 1000.0 AND (CAST(count(*) AS DOUBLE)) <= 20000000.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'row_count' AS check_name, '*' AS column_name, CAST(count(*) AS DOUBLE) AS observed, 'between 100000 and 100000000' AS threshold, coalesce((CAST(count(*) AS DOUBLE)) >= 100000.0 AND (CAST(count(*) AS DOUBLE)) <= 100000000.0, false) AS passed FROM fct_queimada
UNION ALL
SELECT 'fct_clima' AS table_name, 'row_count' AS check_name, '*' AS column_name, CAST(count(*) AS DOUBLE) AS observed, 'between 1000000 and 1000000000' AS threshold, coalesce((CAST(count(*) AS DOUBLE)) >= 1000000.0 AND (CAST(count(*) AS DOUBLE)) <= 1000000000.0, false) AS passed FROM fct_clima
