-- Functional dependencies of the bridge keys.
SELECT 'dim_horario_queimada' AS table_name, 'dependency' AS check_name, 'hora->id_horario_clima' AS column_name, CAST(count(*) FILTER (WHERE d > 1) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE d > 1) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE d > 1) AS DOUBLE)) <= 0.0, false) AS passed FROM (SELECT hora, count(DISTINCT coalesce(CAST(id_horario_clima AS VARCHAR), '<null>')) AS d FROM dim_horario_queimada GROUP BY hora)
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'dependency' AS check_name, 'id_municipio,sigla_uf->id_local_clima' AS column_name, CAST(count(*) FILTER (WHERE d > 1) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE d > 1) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE d > 1) AS DOUBLE)) <= 0.0, false) AS passed FROM (SELECT id_municipio, sigla_uf, count(DISTINCT coalesce(CAST(id_local_clima AS VARCHAR), '<null>')) AS d FROM dim_local_queimada GROUP BY id_municipio, sigla_uf)
