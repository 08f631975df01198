-- Every row of the seven tables as text: its natural key, and its other columns without surrogate keys.
SELECT 'dim_data' AS t, CAST(row(date_time_iso) AS VARCHAR) AS k,
       CAST(row(dia, mes, ano, semestre, trimestre, dia_semana, dia_ano, is_weekend, semana_ano, estacao) AS VARCHAR) AS v FROM dim_data
UNION ALL SELECT 'dim_horario_clima', CAST(hora AS VARCHAR), '' FROM dim_horario_clima
UNION ALL SELECT 'dim_horario_queimada', CAST(row(hora, minuto) AS VARCHAR), '' FROM dim_horario_queimada
UNION ALL SELECT 'dim_local_clima', CAST(row(id_municipio, sigla_uf) AS VARCHAR),
       CAST(row(regiao_uf, nome_uf, nome_municipio) AS VARCHAR) FROM dim_local_clima
UNION ALL SELECT 'dim_local_queimada', CAST(row(id_municipio, sigla_uf, latitude, longitude, bioma) AS VARCHAR),
       CAST(row(regiao_uf, nome_uf, nome_municipio) AS VARCHAR) FROM dim_local_queimada
UNION ALL SELECT 'fct_queimada',
       CAST(row(d.date_time_iso, l.id_municipio, l.sigla_uf, l.latitude, l.longitude, l.bioma, h.hora, h.minuto) AS VARCHAR),
       CAST(row(f.precipitacao, f.risco_fogo, f.potencia_radiativa_fogo, f.dias_sem_chuva) AS VARCHAR)
  FROM fct_queimada f LEFT JOIN dim_data d ON d.id_data = f.id_data LEFT JOIN dim_local_queimada l ON l.id_local = f.id_local
  LEFT JOIN dim_horario_queimada h ON h.id_horario = f.id_horario
UNION ALL SELECT 'fct_clima', CAST(row(d.date_time_iso, l.id_municipio, l.sigla_uf, h.hora) AS VARCHAR),
       CAST(row(temperatura, umidade_relativa, vento_velocidade, vento_direcao, co_ppb, no2_ppb, o3_ppb, pm25_ugm3, so2_ugm3,
                precipitacao_dia) AS VARCHAR)
  FROM fct_clima f LEFT JOIN dim_data d ON d.id_data = f.id_data LEFT JOIN dim_local_clima l ON l.id_local = f.id_local
  LEFT JOIN dim_horario_clima h ON h.id_horario = f.id_horario
