-- The seven warehouse tables as common table expressions over the raw
-- tables fire_detections, weather_readings, state_directory and
-- municipality_directory (DuckDB dialect).  Each query file is appended after
-- these definitions.
clean_fires AS (
  SELECT ano, mes, data_hora, bioma, sigla_uf,
         CASE WHEN regexp_full_match(trim(id_municipio), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(id_municipio) AS INTEGER) END AS id_municipio,
         latitude, longitude, satelite,
         NULLIF(TRY_CAST(trunc(dias_sem_chuva) AS BIGINT), -999) AS dias_sem_chuva,
         precipitacao,
         NULLIF(risco_fogo, -999) AS risco_fogo,
         potencia_radiativa_fogo
  FROM fire_detections
  WHERE bioma IS NOT NULL
),
clean_weather AS (
  SELECT ano, sigla_uf,
         CASE WHEN regexp_full_match(trim(id_municipio), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(id_municipio) AS INTEGER) END AS id_municipio,
         data_hora, co_ppb, no2_ppb, o3_ppb, pm25_ugm3, so2_ugm3, precipitacao_dia,
         temperatura, umidade_relativa, vento_direcao, vento_velocidade
  FROM weather_readings
  WHERE sigla_uf IS NOT NULL AND id_municipio IS NOT NULL
),
clean_delivery AS (
  SELECT ano, mes, data_hora, bioma, sigla_uf,
         CASE WHEN regexp_full_match(trim(id_municipio), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(id_municipio) AS INTEGER) END AS id_municipio,
         latitude, longitude, satelite,
         NULLIF(TRY_CAST(trunc(dias_sem_chuva) AS BIGINT), -999) AS dias_sem_chuva,
         precipitacao,
         NULLIF(risco_fogo, -999) AS risco_fogo,
         potencia_radiativa_fogo
  FROM fire_delivery
  WHERE bioma IS NOT NULL
),
states AS (SELECT DISTINCT sigla, nome, regiao FROM state_directory),
municipalities AS (SELECT DISTINCT id_municipio, nome_municipio FROM municipality_directory),
all_ts AS (
  SELECT DISTINCT date_time_iso FROM (
    SELECT data_hora AS date_time_iso FROM clean_fires
    UNION ALL SELECT data_hora FROM clean_weather)
  WHERE date_time_iso IS NOT NULL
),
dim_data AS (
  SELECT CAST(row_number() OVER (ORDER BY date_time_iso) - 1 AS INTEGER) AS id_data,
         date_time_iso,
         CAST(day(date_time_iso) AS INTEGER) AS dia,
         CAST(month(date_time_iso) AS INTEGER) AS mes,
         CAST(year(date_time_iso) AS INTEGER) AS ano,
         CAST(CASE WHEN month(date_time_iso) <= 6 THEN 1 ELSE 2 END AS INTEGER) AS semestre,
         CAST(quarter(date_time_iso) AS INTEGER) AS trimestre,
         CAST(isodow(date_time_iso) AS INTEGER) AS dia_semana,
         CAST(dayofyear(date_time_iso) AS INTEGER) AS dia_ano,
         isodow(date_time_iso) >= 6 AS is_weekend,
         CAST(week(date_time_iso) AS INTEGER) AS semana_ano,
         CAST(CASE WHEN 100 * month(date_time_iso) + day(date_time_iso) >= 1221
                     OR 100 * month(date_time_iso) + day(date_time_iso) < 320 THEN 1
                   WHEN 100 * month(date_time_iso) + day(date_time_iso) < 621 THEN 2
                   WHEN 100 * month(date_time_iso) + day(date_time_iso) < 922 THEN 3
                   ELSE 4 END AS INTEGER) AS estacao
  FROM all_ts
),
dim_horario_clima AS (
  SELECT CAST(range AS INTEGER) AS id_horario, CAST(range AS INTEGER) AS hora FROM range(24)
),
dim_horario_queimada AS (
  SELECT CAST(h.range * 60 + m.range AS INTEGER) AS id_horario, CAST(h.range AS INTEGER) AS id_horario_clima,
         CAST(h.range AS INTEGER) AS hora, CAST(m.range AS INTEGER) AS minuto
  FROM range(24) h, range(60) m
),
weather_places AS (SELECT DISTINCT id_municipio, sigla_uf FROM clean_weather),
dim_local_clima AS (
  SELECT CAST(row_number() OVER (ORDER BY w.id_municipio NULLS FIRST, w.sigla_uf NULLS FIRST) - 1 AS INTEGER) AS id_local,
         s.regiao AS regiao_uf, w.sigla_uf, s.nome AS nome_uf, m.nome_municipio, w.id_municipio
  FROM weather_places w
  LEFT JOIN municipalities m ON m.id_municipio = w.id_municipio
  LEFT JOIN states s ON s.sigla = w.sigla_uf
),
fire_points AS (SELECT DISTINCT id_municipio, sigla_uf, bioma, latitude, longitude FROM clean_fires),
dim_local_queimada AS (
  SELECT CAST(row_number() OVER (ORDER BY p.id_municipio NULLS FIRST, p.sigla_uf NULLS FIRST,
                                  p.latitude NULLS FIRST, p.longitude NULLS FIRST, p.bioma NULLS FIRST) - 1 AS INTEGER) AS id_local,
         s.regiao AS regiao_uf, p.sigla_uf, s.nome AS nome_uf, m.nome_municipio, p.id_municipio,
         c.id_local AS id_local_clima, p.latitude, p.longitude, p.bioma
  FROM fire_points p
  LEFT JOIN municipalities m ON m.id_municipio = p.id_municipio
  LEFT JOIN states s ON s.sigla = p.sigla_uf
  LEFT JOIN dim_local_clima c ON c.id_municipio = p.id_municipio AND c.sigla_uf = p.sigla_uf
),
keyed_fires AS (
  SELECT d.id_data, l.id_local, hm.id_horario,
         f.precipitacao, f.risco_fogo, f.potencia_radiativa_fogo, f.dias_sem_chuva
  FROM clean_fires f
  LEFT JOIN dim_data d ON d.date_time_iso = f.data_hora
  LEFT JOIN dim_local_queimada l
    ON l.id_municipio = f.id_municipio AND l.sigla_uf = f.sigla_uf AND l.latitude = f.latitude
   AND l.longitude = f.longitude AND l.bioma = f.bioma
  LEFT JOIN dim_horario_queimada hm ON hm.hora = hour(f.data_hora) AND hm.minuto = minute(f.data_hora)
),
fct_queimada AS (
  SELECT id_data, id_local, id_horario, precipitacao, risco_fogo, potencia_radiativa_fogo, dias_sem_chuva
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_data, id_local, id_horario
      ORDER BY precipitacao ASC NULLS LAST, risco_fogo ASC NULLS LAST,
               potencia_radiativa_fogo ASC NULLS LAST, dias_sem_chuva ASC NULLS LAST) AS rn
    FROM keyed_fires)
  WHERE rn = 1
),
keyed_weather AS (
  SELECT d.id_data, l.id_local, hc.id_horario,
         w.temperatura, w.umidade_relativa, w.vento_velocidade, CAST(w.vento_direcao AS DOUBLE) AS vento_direcao,
         w.co_ppb, w.no2_ppb, w.o3_ppb, w.pm25_ugm3, w.so2_ugm3, w.precipitacao_dia
  FROM clean_weather w
  LEFT JOIN dim_data d ON d.date_time_iso = w.data_hora
  LEFT JOIN dim_local_clima l ON l.id_municipio = w.id_municipio AND l.sigla_uf = w.sigla_uf
  LEFT JOIN dim_horario_clima hc ON hc.hora = hour(w.data_hora)
),
fct_clima AS (
  SELECT id_data, id_local, id_horario, temperatura, umidade_relativa, vento_velocidade, vento_direcao,
         co_ppb, no2_ppb, o3_ppb, pm25_ugm3, so2_ugm3, precipitacao_dia
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_data, id_local, id_horario
      ORDER BY temperatura ASC NULLS LAST, umidade_relativa ASC NULLS LAST, vento_velocidade ASC NULLS LAST,
               vento_direcao ASC NULLS LAST, co_ppb ASC NULLS LAST, no2_ppb ASC NULLS LAST, o3_ppb ASC NULLS LAST,
               pm25_ugm3 ASC NULLS LAST, so2_ugm3 ASC NULLS LAST, precipitacao_dia ASC NULLS LAST) AS rn
    FROM keyed_weather)
  WHERE rn = 1
)
