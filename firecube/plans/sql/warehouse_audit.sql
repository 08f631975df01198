-- Every table, relationship and coverage rule of a build whose schemas all match.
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
UNION ALL
SELECT 'dim_data' AS table_name, 'not_null' AS check_name, 'id_data' AS column_name, CAST(count(*) FILTER (WHERE id_data IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_data IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_data IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_data
UNION ALL
SELECT 'dim_data' AS table_name, 'not_null' AS check_name, 'date_time_iso' AS column_name, CAST(count(*) FILTER (WHERE date_time_iso IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE date_time_iso IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE date_time_iso IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_data
UNION ALL
SELECT 'dim_horario_queimada' AS table_name, 'not_null' AS check_name, 'id_horario' AS column_name, CAST(count(*) FILTER (WHERE id_horario IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_horario IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_horario IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_horario_queimada
UNION ALL
SELECT 'dim_horario_queimada' AS table_name, 'not_null' AS check_name, 'hora' AS column_name, CAST(count(*) FILTER (WHERE hora IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE hora IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE hora IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_horario_queimada
UNION ALL
SELECT 'dim_horario_queimada' AS table_name, 'not_null' AS check_name, 'minuto' AS column_name, CAST(count(*) FILTER (WHERE minuto IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE minuto IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE minuto IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_horario_queimada
UNION ALL
SELECT 'dim_horario_clima' AS table_name, 'not_null' AS check_name, 'id_horario' AS column_name, CAST(count(*) FILTER (WHERE id_horario IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_horario IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_horario IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_horario_clima
UNION ALL
SELECT 'dim_horario_clima' AS table_name, 'not_null' AS check_name, 'hora' AS column_name, CAST(count(*) FILTER (WHERE hora IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE hora IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE hora IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_horario_clima
UNION ALL
SELECT 'dim_local_clima' AS table_name, 'not_null' AS check_name, 'id_local' AS column_name, CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_clima
UNION ALL
SELECT 'dim_local_clima' AS table_name, 'not_null' AS check_name, 'id_municipio' AS column_name, CAST(count(*) FILTER (WHERE id_municipio IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_municipio IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_municipio IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_clima
UNION ALL
SELECT 'dim_local_clima' AS table_name, 'not_null' AS check_name, 'sigla_uf' AS column_name, CAST(count(*) FILTER (WHERE sigla_uf IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE sigla_uf IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE sigla_uf IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_clima
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'not_null' AS check_name, 'id_local' AS column_name, CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'not_null' AS check_name, 'id_municipio' AS column_name, CAST(count(*) FILTER (WHERE id_municipio IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_municipio IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_municipio IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'not_null' AS check_name, 'sigla_uf' AS column_name, CAST(count(*) FILTER (WHERE sigla_uf IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE sigla_uf IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE sigla_uf IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'not_null' AS check_name, 'id_data' AS column_name, CAST(count(*) FILTER (WHERE id_data IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_data IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_data IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'not_null' AS check_name, 'id_local' AS column_name, CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'not_null' AS check_name, 'id_horario' AS column_name, CAST(count(*) FILTER (WHERE id_horario IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_horario IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_horario IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_queimada
UNION ALL
SELECT 'fct_clima' AS table_name, 'not_null' AS check_name, 'id_data' AS column_name, CAST(count(*) FILTER (WHERE id_data IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_data IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_data IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'not_null' AS check_name, 'id_local' AS column_name, CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_local IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_queimada' AS table_name, 'null_key_rows' AS check_name, 'id_data,id_local,id_horario' AS column_name, CAST(count(*) FILTER (WHERE id_data IS NULL OR id_local IS NULL OR id_horario IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_data IS NULL OR id_local IS NULL OR id_horario IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_data IS NULL OR id_local IS NULL OR id_horario IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'null_share' AS check_name, 'precipitacao' AS column_name, CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE precipitacao IS NULL) / count(*) ELSE 0.0 END AS DOUBLE) AS observed, '<= 0.3' AS threshold, coalesce((CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE precipitacao IS NULL) / count(*) ELSE 0.0 END AS DOUBLE)) <= 0.3, false) AS passed FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'null_share' AS check_name, 'risco_fogo' AS column_name, CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE risco_fogo IS NULL) / count(*) ELSE 0.0 END AS DOUBLE) AS observed, '<= 0.3' AS threshold, coalesce((CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE risco_fogo IS NULL) / count(*) ELSE 0.0 END AS DOUBLE)) <= 0.3, false) AS passed FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'null_share' AS check_name, 'potencia_radiativa_fogo' AS column_name, CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE potencia_radiativa_fogo IS NULL) / count(*) ELSE 0.0 END AS DOUBLE) AS observed, '<= 0.3' AS threshold, coalesce((CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE potencia_radiativa_fogo IS NULL) / count(*) ELSE 0.0 END AS DOUBLE)) <= 0.3, false) AS passed FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'null_share' AS check_name, 'dias_sem_chuva' AS column_name, CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE dias_sem_chuva IS NULL) / count(*) ELSE 0.0 END AS DOUBLE) AS observed, '<= 0.3' AS threshold, coalesce((CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE dias_sem_chuva IS NULL) / count(*) ELSE 0.0 END AS DOUBLE)) <= 0.3, false) AS passed FROM fct_queimada
UNION ALL
SELECT 'fct_clima' AS table_name, 'null_key_rows' AS check_name, 'id_data,id_local,id_horario' AS column_name, CAST(count(*) FILTER (WHERE id_data IS NULL OR id_local IS NULL OR id_horario IS NULL) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_data IS NULL OR id_local IS NULL OR id_horario IS NULL) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_data IS NULL OR id_local IS NULL OR id_horario IS NULL) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'null_share' AS check_name, 'temperatura' AS column_name, CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE temperatura IS NULL) / count(*) ELSE 0.0 END AS DOUBLE) AS observed, '<= 0.5' AS threshold, coalesce((CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE temperatura IS NULL) / count(*) ELSE 0.0 END AS DOUBLE)) <= 0.5, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'null_share' AS check_name, 'umidade_relativa' AS column_name, CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE umidade_relativa IS NULL) / count(*) ELSE 0.0 END AS DOUBLE) AS observed, '<= 0.5' AS threshold, coalesce((CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE umidade_relativa IS NULL) / count(*) ELSE 0.0 END AS DOUBLE)) <= 0.5, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'null_share' AS check_name, 'vento_velocidade' AS column_name, CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE vento_velocidade IS NULL) / count(*) ELSE 0.0 END AS DOUBLE) AS observed, '<= 0.5' AS threshold, coalesce((CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE vento_velocidade IS NULL) / count(*) ELSE 0.0 END AS DOUBLE)) <= 0.5, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'null_share' AS check_name, 'vento_direcao' AS column_name, CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE vento_direcao IS NULL) / count(*) ELSE 0.0 END AS DOUBLE) AS observed, '<= 0.5' AS threshold, coalesce((CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE vento_direcao IS NULL) / count(*) ELSE 0.0 END AS DOUBLE)) <= 0.5, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'null_share' AS check_name, 'co_ppb' AS column_name, CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE co_ppb IS NULL) / count(*) ELSE 0.0 END AS DOUBLE) AS observed, '<= 0.8' AS threshold, coalesce((CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE co_ppb IS NULL) / count(*) ELSE 0.0 END AS DOUBLE)) <= 0.8, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'null_share' AS check_name, 'no2_ppb' AS column_name, CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE no2_ppb IS NULL) / count(*) ELSE 0.0 END AS DOUBLE) AS observed, '<= 0.8' AS threshold, coalesce((CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE no2_ppb IS NULL) / count(*) ELSE 0.0 END AS DOUBLE)) <= 0.8, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'null_share' AS check_name, 'o3_ppb' AS column_name, CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE o3_ppb IS NULL) / count(*) ELSE 0.0 END AS DOUBLE) AS observed, '<= 0.8' AS threshold, coalesce((CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE o3_ppb IS NULL) / count(*) ELSE 0.0 END AS DOUBLE)) <= 0.8, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'null_share' AS check_name, 'pm25_ugm3' AS column_name, CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE pm25_ugm3 IS NULL) / count(*) ELSE 0.0 END AS DOUBLE) AS observed, '<= 0.8' AS threshold, coalesce((CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE pm25_ugm3 IS NULL) / count(*) ELSE 0.0 END AS DOUBLE)) <= 0.8, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'null_share' AS check_name, 'so2_ugm3' AS column_name, CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE so2_ugm3 IS NULL) / count(*) ELSE 0.0 END AS DOUBLE) AS observed, '<= 0.8' AS threshold, coalesce((CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE so2_ugm3 IS NULL) / count(*) ELSE 0.0 END AS DOUBLE)) <= 0.8, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'null_share' AS check_name, 'precipitacao_dia' AS column_name, CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE precipitacao_dia IS NULL) / count(*) ELSE 0.0 END AS DOUBLE) AS observed, '<= 0.8' AS threshold, coalesce((CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE precipitacao_dia IS NULL) / count(*) ELSE 0.0 END AS DOUBLE)) <= 0.8, false) AS passed FROM fct_clima
UNION ALL
SELECT 'dim_data' AS table_name, 'range' AS check_name, 'id_data' AS column_name, CAST(count(*) FILTER (WHERE id_data IS NOT NULL AND (id_data < 0)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE id_data IS NOT NULL AND (id_data < 0)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE id_data IS NOT NULL AND (id_data < 0)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_data
UNION ALL
SELECT 'dim_data' AS table_name, 'range' AS check_name, 'dia' AS column_name, CAST(count(*) FILTER (WHERE dia IS NOT NULL AND (dia < 1 OR dia > 31)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE dia IS NOT NULL AND (dia < 1 OR dia > 31)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE dia IS NOT NULL AND (dia < 1 OR dia > 31)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_data
UNION ALL
SELECT 'dim_data' AS table_name, 'range' AS check_name, 'mes' AS column_name, CAST(count(*) FILTER (WHERE mes IS NOT NULL AND (mes < 1 OR mes > 12)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE mes IS NOT NULL AND (mes < 1 OR mes > 12)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE mes IS NOT NULL AND (mes < 1 OR mes > 12)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_data
UNION ALL
SELECT 'dim_data' AS table_name, 'range' AS check_name, 'semestre' AS column_name, CAST(count(*) FILTER (WHERE semestre IS NOT NULL AND (semestre < 1 OR semestre > 2)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE semestre IS NOT NULL AND (semestre < 1 OR semestre > 2)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE semestre IS NOT NULL AND (semestre < 1 OR semestre > 2)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_data
UNION ALL
SELECT 'dim_data' AS table_name, 'range' AS check_name, 'trimestre' AS column_name, CAST(count(*) FILTER (WHERE trimestre IS NOT NULL AND (trimestre < 1 OR trimestre > 4)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE trimestre IS NOT NULL AND (trimestre < 1 OR trimestre > 4)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE trimestre IS NOT NULL AND (trimestre < 1 OR trimestre > 4)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_data
UNION ALL
SELECT 'dim_data' AS table_name, 'range' AS check_name, 'dia_semana' AS column_name, CAST(count(*) FILTER (WHERE dia_semana IS NOT NULL AND (dia_semana < 1 OR dia_semana > 7)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE dia_semana IS NOT NULL AND (dia_semana < 1 OR dia_semana > 7)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE dia_semana IS NOT NULL AND (dia_semana < 1 OR dia_semana > 7)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_data
UNION ALL
SELECT 'dim_data' AS table_name, 'range' AS check_name, 'dia_ano' AS column_name, CAST(count(*) FILTER (WHERE dia_ano IS NOT NULL AND (dia_ano < 1 OR dia_ano > 366)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE dia_ano IS NOT NULL AND (dia_ano < 1 OR dia_ano > 366)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE dia_ano IS NOT NULL AND (dia_ano < 1 OR dia_ano > 366)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_data
UNION ALL
SELECT 'dim_data' AS table_name, 'range' AS check_name, 'semana_ano' AS column_name, CAST(count(*) FILTER (WHERE semana_ano IS NOT NULL AND (semana_ano < 1 OR semana_ano > 53)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE semana_ano IS NOT NULL AND (semana_ano < 1 OR semana_ano > 53)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE semana_ano IS NOT NULL AND (semana_ano < 1 OR semana_ano > 53)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_data
UNION ALL
SELECT 'dim_data' AS table_name, 'range' AS check_name, 'estacao' AS column_name, CAST(count(*) FILTER (WHERE estacao IS NOT NULL AND (estacao < 1 OR estacao > 4)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE estacao IS NOT NULL AND (estacao < 1 OR estacao > 4)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE estacao IS NOT NULL AND (estacao < 1 OR estacao > 4)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_data
UNION ALL
SELECT 'dim_horario_queimada' AS table_name, 'range' AS check_name, 'hora' AS column_name, CAST(count(*) FILTER (WHERE hora IS NOT NULL AND (hora < 0 OR hora > 23)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE hora IS NOT NULL AND (hora < 0 OR hora > 23)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE hora IS NOT NULL AND (hora < 0 OR hora > 23)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_horario_queimada
UNION ALL
SELECT 'dim_horario_queimada' AS table_name, 'range' AS check_name, 'minuto' AS column_name, CAST(count(*) FILTER (WHERE minuto IS NOT NULL AND (minuto < 0 OR minuto > 59)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE minuto IS NOT NULL AND (minuto < 0 OR minuto > 59)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE minuto IS NOT NULL AND (minuto < 0 OR minuto > 59)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_horario_queimada
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'range' AS check_name, 'latitude' AS column_name, CAST(count(*) FILTER (WHERE latitude IS NOT NULL AND (latitude < -34 OR latitude > 6)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE latitude IS NOT NULL AND (latitude < -34 OR latitude > 6)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE latitude IS NOT NULL AND (latitude < -34 OR latitude > 6)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'range' AS check_name, 'longitude' AS column_name, CAST(count(*) FILTER (WHERE longitude IS NOT NULL AND (longitude < -74 OR longitude > -34)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE longitude IS NOT NULL AND (longitude < -74 OR longitude > -34)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE longitude IS NOT NULL AND (longitude < -74 OR longitude > -34)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'range' AS check_name, 'precipitacao' AS column_name, CAST(count(*) FILTER (WHERE precipitacao IS NOT NULL AND (precipitacao < 0)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE precipitacao IS NOT NULL AND (precipitacao < 0)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE precipitacao IS NOT NULL AND (precipitacao < 0)) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'range' AS check_name, 'risco_fogo' AS column_name, CAST(count(*) FILTER (WHERE risco_fogo IS NOT NULL AND (risco_fogo < 0)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE risco_fogo IS NOT NULL AND (risco_fogo < 0)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE risco_fogo IS NOT NULL AND (risco_fogo < 0)) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'range' AS check_name, 'dias_sem_chuva' AS column_name, CAST(count(*) FILTER (WHERE dias_sem_chuva IS NOT NULL AND (dias_sem_chuva < 0)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE dias_sem_chuva IS NOT NULL AND (dias_sem_chuva < 0)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE dias_sem_chuva IS NOT NULL AND (dias_sem_chuva < 0)) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'range' AS check_name, 'potencia_radiativa_fogo' AS column_name, CAST(count(*) FILTER (WHERE potencia_radiativa_fogo IS NOT NULL AND (potencia_radiativa_fogo < -10 OR potencia_radiativa_fogo > 10000)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE potencia_radiativa_fogo IS NOT NULL AND (potencia_radiativa_fogo < -10 OR potencia_radiativa_fogo > 10000)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE potencia_radiativa_fogo IS NOT NULL AND (potencia_radiativa_fogo < -10 OR potencia_radiativa_fogo > 10000)) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_queimada
UNION ALL
SELECT 'fct_clima' AS table_name, 'range' AS check_name, 'temperatura' AS column_name, CAST(count(*) FILTER (WHERE temperatura IS NOT NULL AND (temperatura < -50 OR temperatura > 60)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE temperatura IS NOT NULL AND (temperatura < -50 OR temperatura > 60)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE temperatura IS NOT NULL AND (temperatura < -50 OR temperatura > 60)) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'range' AS check_name, 'umidade_relativa' AS column_name, CAST(count(*) FILTER (WHERE umidade_relativa IS NOT NULL AND (umidade_relativa < 0 OR umidade_relativa > 100)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE umidade_relativa IS NOT NULL AND (umidade_relativa < 0 OR umidade_relativa > 100)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE umidade_relativa IS NOT NULL AND (umidade_relativa < 0 OR umidade_relativa > 100)) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'range' AS check_name, 'vento_direcao' AS column_name, CAST(count(*) FILTER (WHERE vento_direcao IS NOT NULL AND (vento_direcao < 0 OR vento_direcao > 360)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE vento_direcao IS NOT NULL AND (vento_direcao < 0 OR vento_direcao > 360)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE vento_direcao IS NOT NULL AND (vento_direcao < 0 OR vento_direcao > 360)) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'range' AS check_name, 'vento_velocidade' AS column_name, CAST(count(*) FILTER (WHERE vento_velocidade IS NOT NULL AND (vento_velocidade < 0)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE vento_velocidade IS NOT NULL AND (vento_velocidade < 0)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE vento_velocidade IS NOT NULL AND (vento_velocidade < 0)) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'range' AS check_name, 'co_ppb' AS column_name, CAST(count(*) FILTER (WHERE co_ppb IS NOT NULL AND (co_ppb < 0)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE co_ppb IS NOT NULL AND (co_ppb < 0)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE co_ppb IS NOT NULL AND (co_ppb < 0)) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'range' AS check_name, 'no2_ppb' AS column_name, CAST(count(*) FILTER (WHERE no2_ppb IS NOT NULL AND (no2_ppb < 0)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE no2_ppb IS NOT NULL AND (no2_ppb < 0)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE no2_ppb IS NOT NULL AND (no2_ppb < 0)) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'range' AS check_name, 'o3_ppb' AS column_name, CAST(count(*) FILTER (WHERE o3_ppb IS NOT NULL AND (o3_ppb < 0)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE o3_ppb IS NOT NULL AND (o3_ppb < 0)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE o3_ppb IS NOT NULL AND (o3_ppb < 0)) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'range' AS check_name, 'pm25_ugm3' AS column_name, CAST(count(*) FILTER (WHERE pm25_ugm3 IS NOT NULL AND (pm25_ugm3 < 0)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE pm25_ugm3 IS NOT NULL AND (pm25_ugm3 < 0)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE pm25_ugm3 IS NOT NULL AND (pm25_ugm3 < 0)) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'range' AS check_name, 'so2_ugm3' AS column_name, CAST(count(*) FILTER (WHERE so2_ugm3 IS NOT NULL AND (so2_ugm3 < 0)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE so2_ugm3 IS NOT NULL AND (so2_ugm3 < 0)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE so2_ugm3 IS NOT NULL AND (so2_ugm3 < 0)) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'range' AS check_name, 'precipitacao_dia' AS column_name, CAST(count(*) FILTER (WHERE precipitacao_dia IS NOT NULL AND (precipitacao_dia < 0)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE precipitacao_dia IS NOT NULL AND (precipitacao_dia < 0)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE precipitacao_dia IS NOT NULL AND (precipitacao_dia < 0)) AS DOUBLE)) <= 0.0, false) AS passed FROM fct_clima
UNION ALL
SELECT 'dim_local_clima' AS table_name, 'domain' AS check_name, 'regiao_uf' AS column_name, CAST(count(*) FILTER (WHERE regiao_uf IS NOT NULL AND regiao_uf NOT IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul')) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE regiao_uf IS NOT NULL AND regiao_uf NOT IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul')) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE regiao_uf IS NOT NULL AND regiao_uf NOT IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul')) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_clima
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'domain' AS check_name, 'regiao_uf' AS column_name, CAST(count(*) FILTER (WHERE regiao_uf IS NOT NULL AND regiao_uf NOT IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul')) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE regiao_uf IS NOT NULL AND regiao_uf NOT IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul')) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE regiao_uf IS NOT NULL AND regiao_uf NOT IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul')) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'domain' AS check_name, 'bioma' AS column_name, CAST(count(*) FILTER (WHERE bioma IS NOT NULL AND bioma NOT IN ('Amazônia', 'Cerrado', 'Mata Atlântica', 'Caatinga', 'Pampa', 'Pantanal')) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE bioma IS NOT NULL AND bioma NOT IN ('Amazônia', 'Cerrado', 'Mata Atlântica', 'Caatinga', 'Pampa', 'Pantanal')) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE bioma IS NOT NULL AND bioma NOT IN ('Amazônia', 'Cerrado', 'Mata Atlântica', 'Caatinga', 'Pampa', 'Pantanal')) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'dim_horario_clima' AS table_name, 'required_values' AS check_name, 'hora' AS column_name, CAST(24 - count(DISTINCT hora) FILTER (WHERE hora BETWEEN 0 AND 23) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(24 - count(DISTINCT hora) FILTER (WHERE hora BETWEEN 0 AND 23) AS DOUBLE)) >= 0.0 AND (CAST(24 - count(DISTINCT hora) FILTER (WHERE hora BETWEEN 0 AND 23) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_horario_clima
UNION ALL
SELECT 'dim_local_clima' AS table_name, 'row_rule' AS check_name, 'sigla_uf' AS column_name, CAST(count(*) FILTER (WHERE NOT (sigla_uf IS NULL OR length(sigla_uf) = 2)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE NOT (sigla_uf IS NULL OR length(sigla_uf) = 2)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE NOT (sigla_uf IS NULL OR length(sigla_uf) = 2)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_clima
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'row_rule' AS check_name, 'sigla_uf' AS column_name, CAST(count(*) FILTER (WHERE NOT (sigla_uf IS NULL OR length(sigla_uf) = 2)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE NOT (sigla_uf IS NULL OR length(sigla_uf) = 2)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE NOT (sigla_uf IS NULL OR length(sigla_uf) = 2)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'dim_data' AS table_name, 'row_rule' AS check_name, 'is_weekend,dia_semana' AS column_name, CAST(count(*) FILTER (WHERE NOT coalesce(is_weekend = (dia_semana >= 6), false)) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE NOT coalesce(is_weekend = (dia_semana >= 6), false)) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE NOT coalesce(is_weekend = (dia_semana >= 6), false)) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_data
UNION ALL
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
UNION ALL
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
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'link_agrees' AS check_name, 'id_municipio,sigla_uf' AS column_name, CAST(count(*) FILTER (WHERE q.id_municipio IS DISTINCT FROM c.id_municipio OR q.sigla_uf IS DISTINCT FROM c.sigla_uf) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE q.id_municipio IS DISTINCT FROM c.id_municipio OR q.sigla_uf IS DISTINCT FROM c.sigla_uf) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE q.id_municipio IS DISTINCT FROM c.id_municipio OR q.sigla_uf IS DISTINCT FROM c.sigla_uf) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_queimada q JOIN dim_local_clima c ON q.id_local_clima = c.id_local
UNION ALL
SELECT 'dim_horario_queimada' AS table_name, 'link_agrees' AS check_name, 'hora' AS column_name, CAST(count(*) FILTER (WHERE q.hora IS DISTINCT FROM c.hora) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE q.hora IS DISTINCT FROM c.hora) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE q.hora IS DISTINCT FROM c.hora) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_horario_queimada q JOIN dim_horario_clima c ON q.id_horario_clima = c.id_horario
UNION ALL
SELECT 'dim_horario_queimada' AS table_name, 'dependency' AS check_name, 'hora->id_horario_clima' AS column_name, CAST(count(*) FILTER (WHERE d > 1) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE d > 1) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE d > 1) AS DOUBLE)) <= 0.0, false) AS passed FROM (SELECT hora, count(DISTINCT coalesce(CAST(id_horario_clima AS VARCHAR), '<null>')) AS d FROM dim_horario_queimada GROUP BY hora)
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'dependency' AS check_name, 'id_municipio,sigla_uf->id_local_clima' AS column_name, CAST(count(*) FILTER (WHERE d > 1) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE d > 1) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE d > 1) AS DOUBLE)) <= 0.0, false) AS passed FROM (SELECT id_municipio, sigla_uf, count(DISTINCT coalesce(CAST(id_local_clima AS VARCHAR), '<null>')) AS d FROM dim_local_queimada GROUP BY id_municipio, sigla_uf)
UNION ALL
SELECT 'dim_local_clima' AS table_name, 'distinct_min' AS check_name, 'sigla_uf' AS column_name, CAST(count(DISTINCT sigla_uf) AS DOUBLE) AS observed, '>= 10' AS threshold, coalesce((CAST(count(DISTINCT sigla_uf) AS DOUBLE)) >= 10.0, false) AS passed FROM dim_local_clima
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'distinct_min' AS check_name, 'sigla_uf' AS column_name, CAST(count(DISTINCT sigla_uf) AS DOUBLE) AS observed, '>= 15' AS threshold, coalesce((CAST(count(DISTINCT sigla_uf) AS DOUBLE)) >= 15.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'distinct_min' AS check_name, 'bioma' AS column_name, CAST(count(DISTINCT bioma) AS DOUBLE) AS observed, '>= 3' AS threshold, coalesce((CAST(count(DISTINCT bioma) AS DOUBLE)) >= 3.0, false) AS passed FROM dim_local_queimada
UNION ALL
SELECT 'dim_local_queimada' AS table_name, 'distinct_min' AS check_name, 'regiao_uf' AS column_name, CAST(count(DISTINCT regiao_uf) AS DOUBLE) AS observed, '>= 3' AS threshold, coalesce((CAST(count(DISTINCT regiao_uf) AS DOUBLE)) >= 3.0, false) AS passed FROM dim_local_queimada
UNION ALL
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
