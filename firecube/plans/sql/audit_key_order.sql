-- Surrogate keys are unique, non-negative and follow the natural key.
SELECT 'dim_data' AS table_name, 'key_negative' AS check_name, 'id_data' AS column_name, CAST(count(*) FILTER (WHERE id_data < 0) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_data < 0) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_data < 0) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_data
UNION ALL
SELECT 'dim_data' AS table_name, 'key_duplicate' AS check_name, 'id_data' AS column_name, CAST(count(*) - count(DISTINCT id_data) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) - count(DISTINCT id_data) AS DOUBLE)) >= 0.0 AND (CAST(count(*) - count(DISTINCT id_data) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_data
UNION ALL
SELECT 'dim_data' AS table_name, 'key_order' AS check_name, 'id_data' AS column_name, CAST(count(*) FILTER (WHERE id_data IS DISTINCT FROM pos) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_data IS DISTINCT FROM pos) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_data IS DISTINCT FROM pos) AS DOUBLE)) <= 0.0, false) AS passed FROM (SELECT id_data, row_number() OVER (ORDER BY date_time_iso NULLS FIRST, id_data NULLS FIRST) - 1 AS pos FROM dim_data)
UNION ALL
SELECT 'dim_local_clima' AS table_name, 'key_negative' AS check_name, 'id_local' AS column_name, CAST(count(*) FILTER (WHERE id_local < 0) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_local < 0) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_local < 0) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_clima
UNION ALL
SELECT 'dim_local_clima' AS table_name, 'key_duplicate' AS check_name, 'id_local' AS column_name, CAST(count(*) - count(DISTINCT id_local) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) - count(DISTINCT id_local) AS DOUBLE)) >= 0.0 AND (CAST(count(*) - count(DISTINCT id_local) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_clima
UNION ALL
SELECT 'dim_local_clima' AS table_name, 'key_order' AS check_name, 'id_local' AS column_name, CAST(count(*) FILTER (WHERE id_local IS DISTINCT FROM pos) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_local IS DISTINCT FROM pos) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_local IS DISTINCT FROM pos) AS DOUBLE)) <= 0.0, false) AS passed FROM (SELECT id_local, row_number() OVER (ORDER BY id_municipio NULLS FIRST, sigla_uf NULLS FIRST, id_local NULLS FIRST) - 1 AS pos FROM dim_local_clima)
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'key_negative' AS check_name, 'id_local' AS column_name, CAST(count(*) FILTER (WHERE id_local < 0) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_local < 0) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_local < 0) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'key_duplicate' AS check_name, 'id_local' AS column_name, CAST(count(*) - count(DISTINCT id_local) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) - count(DISTINCT id_local) AS DOUBLE)) >= 0.0 AND (CAST(count(*) - count(DISTINCT id_local) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'key_order' AS check_name, 'id_local' AS column_name, CAST(count(*) FILTER (WHERE id_local IS DISTINCT FROM pos) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_local IS DISTINCT FROM pos) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_local IS DISTINCT FROM pos) AS DOUBLE)) <= 0.0, false) AS passed FROM (SELECT id_local, row_number() OVER (ORDER BY id_municipio NULLS FIRST, sigla_uf NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, bioma NULLS FIRST, id_local NULLS FIRST) - 1 AS pos FROM dim_local_queimada)
