-- Values outside allowed sets, and required hours that never occur.
SELECT 'dim_local_clima' AS table_name, 'domain' AS check_name, 'regiao_uf' AS column_name, CAST(count(*) FILTER (WHERE regiao_uf IS NOT NULL AND regiao_uf NOT IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul')) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE regiao_uf IS NOT NULL AND regiao_uf NOT IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul')) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE regiao_uf IS NOT NULL AND regiao_uf NOT IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul')) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_clima
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'domain' AS check_name, 'regiao_uf' AS column_name, CAST(count(*) FILTER (WHERE regiao_uf IS NOT NULL AND regiao_uf NOT IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul')) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE regiao_uf IS NOT NULL AND regiao_uf NOT IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul')) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE regiao_uf IS NOT NULL AND regiao_uf NOT IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul')) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'domain' AS check_name, 'bioma' AS column_name, CAST(count(*) FILTER (WHERE bioma IS NOT NULL AND bioma NOT IN ('Amazônia', 'Cerrado', 'Mata Atlântica', 'Caatinga', 'Pampa', 'Pantanal')) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE bioma IS NOT NULL AND bioma NOT IN ('Amazônia', 'Cerrado', 'Mata Atlântica', 'Caatinga', 'Pampa', 'Pantanal')) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE bioma IS NOT NULL AND bioma NOT IN ('Amazônia', 'Cerrado', 'Mata Atlântica', 'Caatinga', 'Pampa', 'Pantanal')) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'dim_horario_clima' AS table_name, 'required_values' AS check_name, 'hora' AS column_name, CAST(24 - count(DISTINCT hora) FILTER (WHERE hora BETWEEN 0 AND 23) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(24 - count(DISTINCT hora) FILTER (WHERE hora BETWEEN 0 AND 23) AS DOUBLE)) >= 0.0 AND (CAST(24 - count(DISTINCT hora) FILTER (WHERE hora BETWEEN 0 AND 23) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_horario_clima
