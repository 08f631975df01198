-- Values outside inclusive bounds; NULL passes.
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
