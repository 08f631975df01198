-- NULLs, sentinels, unreadable codes, dropped rows and exact repeats of the raw inputs.
SELECT 'fire_detections' AS table_name, 'null' AS check_name, 'ano' AS column_name, count(*) FILTER (WHERE ano IS NULL) AS observed FROM fire_detections
UNION ALL
SELECT 'fire_detections' AS table_name, 'null' AS check_name, 'mes' AS column_name, count(*) FILTER (WHERE mes IS NULL) AS observed FROM fire_detections
UNION ALL
SELECT 'fire_detections' AS table_name, 'null' AS check_name, 'data_hora' AS column_name, count(*) FILTER (WHERE data_hora IS NULL) AS observed FROM fire_detections
UNION ALL
SELECT 'fire_detections' AS table_name, 'null' AS check_name, 'bioma' AS column_name, count(*) FILTER (WHERE bioma IS NULL) AS observed FROM fire_detections
UNION ALL
SELECT 'fire_detections' AS table_name, 'null' AS check_name, 'sigla_uf' AS column_name, count(*) FILTER (WHERE sigla_uf IS NULL) AS observed FROM fire_detections
UNION ALL
SELECT 'fire_detections' AS table_name, 'null' AS check_name, 'id_municipio' AS column_name, count(*) FILTER (WHERE id_municipio IS NULL) AS observed FROM fire_detections
UNION ALL
SELECT 'fire_detections' AS table_name, 'null' AS check_name, 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL) AS observed FROM fire_detections
UNION ALL
SELECT 'fire_detections' AS table_name, 'null' AS check_name, 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NULL) AS observed FROM fire_detections
UNION ALL
SELECT 'fire_detections' AS table_name, 'null' AS check_name, 'satelite' AS column_name, count(*) FILTER (WHERE satelite IS NULL) AS observed FROM fire_detections
UNION ALL
SELECT 'fire_detections' AS table_name, 'null' AS check_name, 'dias_sem_chuva' AS column_name, count(*) FILTER (WHERE dias_sem_chuva IS NULL) AS observed FROM fire_detections
UNION ALL
SELECT 'fire_detections' AS table_name, 'null' AS check_name, 'precipitacao' AS column_name, count(*) FILTER (WHERE precipitacao IS NULL) AS observed FROM fire_detections
UNION ALL
SELECT 'fire_detections' AS table_name, 'null' AS check_name, 'risco_fogo' AS column_name, count(*) FILTER (WHERE risco_fogo IS NULL) AS observed FROM fire_detections
UNION ALL
SELECT 'fire_detections' AS table_name, 'null' AS check_name, 'potencia_radiativa_fogo' AS column_name, count(*) FILTER (WHERE potencia_radiativa_fogo IS NULL) AS observed FROM fire_detections
UNION ALL
SELECT 'fire_detections', 'sentinel', 'dias_sem_chuva', count(*) FILTER (WHERE dias_sem_chuva = -999) FROM fire_detections
UNION ALL
SELECT 'fire_detections', 'sentinel', 'precipitacao', count(*) FILTER (WHERE precipitacao = -999) FROM fire_detections
UNION ALL
SELECT 'fire_detections', 'sentinel', 'risco_fogo', count(*) FILTER (WHERE risco_fogo = -999) FROM fire_detections
UNION ALL
SELECT 'fire_detections', 'sentinel', 'potencia_radiativa_fogo', count(*) FILTER (WHERE potencia_radiativa_fogo = -999) FROM fire_detections
UNION ALL
SELECT 'fire_detections', 'unreadable', 'id_municipio', count(*) FILTER (WHERE id_municipio IS NOT NULL AND NOT regexp_full_match(trim(id_municipio), '[+-]?[0-9]+')) FROM fire_detections
UNION ALL
SELECT 'fire_detections', 'dropped', 'bioma', count(*) FILTER (WHERE bioma IS NULL) FROM fire_detections
UNION ALL
SELECT 'fire_detections', 'repeated', '*', (SELECT count(*) FROM fire_detections) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fire_detections))
UNION ALL
SELECT 'weather_readings', 'null', 'ano', count(*) FILTER (WHERE ano IS NULL) FROM weather_readings
UNION ALL
SELECT 'weather_readings', 'null', 'sigla_uf', count(*) FILTER (WHERE sigla_uf IS NULL) FROM weather_readings
UNION ALL
SELECT 'weather_readings', 'null', 'id_municipio', count(*) FILTER (WHERE id_municipio IS NULL) FROM weather_readings
UNION ALL
SELECT 'weather_readings', 'null', 'data_hora', count(*) FILTER (WHERE data_hora IS NULL) FROM weather_readings
UNION ALL
SELECT 'weather_readings', 'null', 'co_ppb', count(*) FILTER (WHERE co_ppb IS NULL) FROM weather_readings
UNION ALL
SELECT 'weather_readings', 'null', 'no2_ppb', count(*) FILTER (WHERE no2_ppb IS NULL) FROM weather_readings
UNION ALL
SELECT 'weather_readings', 'null', 'o3_ppb', count(*) FILTER (WHERE o3_ppb IS NULL) FROM weather_readings
UNION ALL
SELECT 'weather_readings', 'null', 'pm25_ugm3', count(*) FILTER (WHERE pm25_ugm3 IS NULL) FROM weather_readings
UNION ALL
SELECT 'weather_readings', 'null', 'so2_ugm3', count(*) FILTER (WHERE so2_ugm3 IS NULL) FROM weather_readings
UNION ALL
SELECT 'weather_readings', 'null', 'precipitacao_dia', count(*) FILTER (WHERE precipitacao_dia IS NULL) FROM weather_readings
UNION ALL
SELECT 'weather_readings', 'null', 'temperatura', count(*) FILTER (WHERE temperatura IS NULL) FROM weather_readings
UNION ALL
SELECT 'weather_readings', 'null', 'umidade_relativa', count(*) FILTER (WHERE umidade_relativa IS NULL) FROM weather_readings
UNION ALL
SELECT 'weather_readings', 'null', 'vento_direcao', count(*) FILTER (WHERE vento_direcao IS NULL) FROM weather_readings
UNION ALL
SELECT 'weather_readings', 'null', 'vento_velocidade', count(*) FILTER (WHERE vento_velocidade IS NULL) FROM weather_readings
UNION ALL
SELECT 'weather_readings', 'unreadable', 'id_municipio', count(*) FILTER (WHERE id_municipio IS NOT NULL AND NOT regexp_full_match(trim(id_municipio), '[+-]?[0-9]+')) FROM weather_readings
UNION ALL
SELECT 'weather_readings', 'dropped', 'sigla_uf,id_municipio', count(*) FILTER (WHERE sigla_uf IS NULL OR id_municipio IS NULL) FROM weather_readings
UNION ALL
SELECT 'weather_readings', 'repeated', '*', (SELECT count(*) FROM weather_readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_readings))
