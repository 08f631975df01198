-- Row-level invariants.
SELECT 'dim_local_clima' AS table_name, 'row_rule' AS check_name, 'sigla_uf' AS column_name, CAST(count(*) FILTER (WHERE NOT (sigla_uf IS NULL OR length(sigla_uf) = 2)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE NOT (sigla_uf IS NULL OR length(sigla_uf) = 2)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE NOT (sigla_uf IS NULL OR length(sigla_uf) = 2)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_clima
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'row_rule' AS check_name, 'sigla_uf' AS column_name, CAST(count(*) FILTER (WHERE NOT (sigla_uf IS NULL OR length(sigla_uf) = 2)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE NOT (sigla_uf IS NULL OR length(sigla_uf) = 2)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE NOT (sigla_uf IS NULL OR length(sigla_uf) = 2)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'dim_data' AS table_name, 'row_rule' AS check_name, 'is_weekend,dia_semana' AS column_name, CAST(count(*) FILTER (WHERE NOT coalesce(is_weekend = (dia_semana >= 6), false)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE NOT coalesce(is_weekend = (dia_semana >= 6), false)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE NOT coalesce(is_weekend = (dia_semana >= 6), false)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_data
