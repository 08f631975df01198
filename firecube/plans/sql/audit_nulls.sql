-- NULL rules of the warehouse tables.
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
