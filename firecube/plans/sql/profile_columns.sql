-- Count, NULLs, minimum, maximum and mean of every fact column.
SELECT 'fct_queimada' AS table_name, 'id_data' AS column_name, count(*) AS n, count(*) FILTER (WHERE id_data IS NULL) AS n_null, min(CAST(id_data AS DOUBLE)) AS min_value, max(CAST(id_data AS DOUBLE)) AS max_value, avg(CAST(id_data AS DOUBLE)) AS mean_value FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'id_local' AS column_name, count(*) AS n, count(*) FILTER (WHERE id_local IS NULL) AS n_null, min(CAST(id_local AS DOUBLE)) AS min_value, max(CAST(id_local AS DOUBLE)) AS max_value, avg(CAST(id_local AS DOUBLE)) AS mean_value FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'id_horario' AS column_name, count(*) AS n, count(*) FILTER (WHERE id_horario IS NULL) AS n_null, min(CAST(id_horario AS DOUBLE)) AS min_value, max(CAST(id_horario AS DOUBLE)) AS max_value, avg(CAST(id_horario AS DOUBLE)) AS mean_value FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'precipitacao' AS column_name, count(*) AS n, count(*) FILTER (WHERE precipitacao IS NULL) AS n_null, min(CAST(precipitacao AS DOUBLE)) AS min_value, max(CAST(precipitacao AS DOUBLE)) AS max_value, avg(CAST(precipitacao AS DOUBLE)) AS mean_value FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'risco_fogo' AS column_name, count(*) AS n, count(*) FILTER (WHERE risco_fogo IS NULL) AS n_null, min(CAST(risco_fogo AS DOUBLE)) AS min_value, max(CAST(risco_fogo AS DOUBLE)) AS max_value, avg(CAST(risco_fogo AS DOUBLE)) AS mean_value FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'potencia_radiativa_fogo' AS column_name, count(*) AS n, count(*) FILTER (WHERE potencia_radiativa_fogo IS NULL) AS n_null, min(CAST(potencia_radiativa_fogo AS DOUBLE)) AS min_value, max(CAST(potencia_radiativa_fogo AS DOUBLE)) AS max_value, avg(CAST(potencia_radiativa_fogo AS DOUBLE)) AS mean_value FROM fct_queimada
UNION ALL
SELECT 'fct_queimada' AS table_name, 'dias_sem_chuva' AS column_name, count(*) AS n, count(*) FILTER (WHERE dias_sem_chuva IS NULL) AS n_null, min(CAST(dias_sem_chuva AS DOUBLE)) AS min_value, max(CAST(dias_sem_chuva AS DOUBLE)) AS max_value, avg(CAST(dias_sem_chuva AS DOUBLE)) AS mean_value FROM fct_queimada
UNION ALL
SELECT 'fct_clima' AS table_name, 'id_data' AS column_name, count(*) AS n, count(*) FILTER (WHERE id_data IS NULL) AS n_null, min(CAST(id_data AS DOUBLE)) AS min_value, max(CAST(id_data AS DOUBLE)) AS max_value, avg(CAST(id_data AS DOUBLE)) AS mean_value FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'id_local' AS column_name, count(*) AS n, count(*) FILTER (WHERE id_local IS NULL) AS n_null, min(CAST(id_local AS DOUBLE)) AS min_value, max(CAST(id_local AS DOUBLE)) AS max_value, avg(CAST(id_local AS DOUBLE)) AS mean_value FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'id_horario' AS column_name, count(*) AS n, count(*) FILTER (WHERE id_horario IS NULL) AS n_null, min(CAST(id_horario AS DOUBLE)) AS min_value, max(CAST(id_horario AS DOUBLE)) AS max_value, avg(CAST(id_horario AS DOUBLE)) AS mean_value FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'temperatura' AS column_name, count(*) AS n, count(*) FILTER (WHERE temperatura IS NULL) AS n_null, min(CAST(temperatura AS DOUBLE)) AS min_value, max(CAST(temperatura AS DOUBLE)) AS max_value, avg(CAST(temperatura AS DOUBLE)) AS mean_value FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'umidade_relativa' AS column_name, count(*) AS n, count(*) FILTER (WHERE umidade_relativa IS NULL) AS n_null, min(CAST(umidade_relativa AS DOUBLE)) AS min_value, max(CAST(umidade_relativa AS DOUBLE)) AS max_value, avg(CAST(umidade_relativa AS DOUBLE)) AS mean_value FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'vento_velocidade' AS column_name, count(*) AS n, count(*) FILTER (WHERE vento_velocidade IS NULL) AS n_null, min(CAST(vento_velocidade AS DOUBLE)) AS min_value, max(CAST(vento_velocidade AS DOUBLE)) AS max_value, avg(CAST(vento_velocidade AS DOUBLE)) AS mean_value FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'vento_direcao' AS column_name, count(*) AS n, count(*) FILTER (WHERE vento_direcao IS NULL) AS n_null, min(CAST(vento_direcao AS DOUBLE)) AS min_value, max(CAST(vento_direcao AS DOUBLE)) AS max_value, avg(CAST(vento_direcao AS DOUBLE)) AS mean_value FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'co_ppb' AS column_name, count(*) AS n, count(*) FILTER (WHERE co_ppb IS NULL) AS n_null, min(CAST(co_ppb AS DOUBLE)) AS min_value, max(CAST(co_ppb AS DOUBLE)) AS max_value, avg(CAST(co_ppb AS DOUBLE)) AS mean_value FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'no2_ppb' AS column_name, count(*) AS n, count(*) FILTER (WHERE no2_ppb IS NULL) AS n_null, min(CAST(no2_ppb AS DOUBLE)) AS min_value, max(CAST(no2_ppb AS DOUBLE)) AS max_value, avg(CAST(no2_ppb AS DOUBLE)) AS mean_value FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'o3_ppb' AS column_name, count(*) AS n, count(*) FILTER (WHERE o3_ppb IS NULL) AS n_null, min(CAST(o3_ppb AS DOUBLE)) AS min_value, max(CAST(o3_ppb AS DOUBLE)) AS max_value, avg(CAST(o3_ppb AS DOUBLE)) AS mean_value FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'pm25_ugm3' AS column_name, count(*) AS n, count(*) FILTER (WHERE pm25_ugm3 IS NULL) AS n_null, min(CAST(pm25_ugm3 AS DOUBLE)) AS min_value, max(CAST(pm25_ugm3 AS DOUBLE)) AS max_value, avg(CAST(pm25_ugm3 AS DOUBLE)) AS mean_value FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'so2_ugm3' AS column_name, count(*) AS n, count(*) FILTER (WHERE so2_ugm3 IS NULL) AS n_null, min(CAST(so2_ugm3 AS DOUBLE)) AS min_value, max(CAST(so2_ugm3 AS DOUBLE)) AS max_value, avg(CAST(so2_ugm3 AS DOUBLE)) AS mean_value FROM fct_clima
UNION ALL
SELECT 'fct_clima' AS table_name, 'precipitacao_dia' AS column_name, count(*) AS n, count(*) FILTER (WHERE precipitacao_dia IS NULL) AS n_null, min(CAST(precipitacao_dia AS DOUBLE)) AS min_value, max(CAST(precipitacao_dia AS DOUBLE)) AS max_value, avg(CAST(precipitacao_dia AS DOUBLE)) AS mean_value FROM fct_clima
