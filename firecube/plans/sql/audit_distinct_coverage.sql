-- Minimum numbers of distinct states, biomes and regions.
SELECT 'dim_local_clima' AS table_name, 'distinct_min' AS check_name, 'sigla_uf' AS column_name, CAST(count(DISTINCT sigla_uf) AS DOUBLE) AS observed, '>= 10' AS threshold, coalesce((CAST(count(DISTINCT sigla_uf) AS DOUBLE)) >= 10.0, false) AS passed FROM dim_local_clima
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'distinct_min' AS check_name, 'sigla_uf' AS column_name, CAST(count(DISTINCT sigla_uf) AS DOUBLE) AS observed, '>= 15' AS threshold, coalesce((CAST(count(DISTINCT sigla_uf) AS DOUBLE)) >= 15.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'distinct_min' AS check_name, 'bioma' AS column_name, CAST(count(DISTINCT bioma) AS DOUBLE) AS observed, '>= 3' AS threshold, coalesce((CAST(count(DISTINCT bioma) AS DOUBLE)) >= 3.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'distinct_min' AS check_name, 'regiao_uf' AS column_name, CAST(count(DISTINCT regiao_uf) AS DOUBLE) AS observed, '>= 3' AS threshold, coalesce((CAST(count(DISTINCT regiao_uf) AS DOUBLE)) >= 3.0, false) AS passed FROM dim_local_queimada
