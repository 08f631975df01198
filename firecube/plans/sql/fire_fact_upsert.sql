-- The fire fact after merging the later delivery: delivery rows replace stored rows of the same key.
SELECT * FROM (WITH ext_dates AS (
    SELECT * FROM dim_data
    UNION ALL
    SELECT CAST((SELECT coalesce(max(id_data), -1) FROM dim_data) + row_number() OVER (ORDER BY ts) AS INTEGER) AS id_data,
           ts AS date_time_iso, CAST(day(ts) AS INTEGER) AS dia, CAST(month(ts) AS INTEGER) AS mes, CAST(year(ts) AS INTEGER) AS ano,
         CAST(CASE WHEN month(ts) <= 6 THEN 1 ELSE 2 END AS INTEGER) AS semestre, CAST(quarter(ts) AS INTEGER) AS trimestre,
         CAST(isodow(ts) AS INTEGER) AS dia_semana, CAST(dayofyear(ts) AS INTEGER) AS dia_ano, isodow(ts) >= 6 AS is_weekend,
         CAST(week(ts) AS INTEGER) AS semana_ano,
         CAST(CASE WHEN 100 * month(ts) + day(ts) >= 1221 OR 100 * month(ts) + day(ts) < 320 THEN 1
                   WHEN 100 * month(ts) + day(ts) < 621 THEN 2 WHEN 100 * month(ts) + day(ts) < 922 THEN 3
                   ELSE 4 END AS INTEGER) AS estacao
    FROM (SELECT DISTINCT data_hora AS ts FROM clean_delivery
          WHERE data_hora IS NOT NULL AND data_hora NOT IN (SELECT date_time_iso FROM dim_data))),
  ext_points AS (
    SELECT * FROM dim_local_queimada
    UNION ALL
    SELECT CAST((SELECT coalesce(max(id_local), -1) FROM dim_local_queimada)
                + row_number() OVER (ORDER BY p.id_municipio NULLS FIRST, p.sigla_uf NULLS FIRST, p.latitude NULLS FIRST,
                                     p.longitude NULLS FIRST, p.bioma NULLS FIRST) AS INTEGER) AS id_local,
           s.regiao AS regiao_uf, p.sigla_uf, s.nome AS nome_uf, m.nome_municipio, p.id_municipio,
           c.id_local AS id_local_clima, p.latitude, p.longitude, p.bioma
    FROM (SELECT id_municipio, sigla_uf, bioma, latitude, longitude FROM clean_delivery
          EXCEPT SELECT id_municipio, sigla_uf, bioma, latitude, longitude FROM dim_local_queimada) p
    LEFT JOIN municipalities m ON m.id_municipio = p.id_municipio
    LEFT JOIN states s ON s.sigla = p.sigla_uf
    LEFT JOIN dim_local_clima c ON c.id_municipio = p.id_municipio AND c.sigla_uf = p.sigla_uf),
  incoming AS (
    SELECT id_data, id_local, id_horario, precipitacao, risco_fogo, potencia_radiativa_fogo, dias_sem_chuva FROM (
      SELECT d.id_data, l.id_local, hm.id_horario, f.precipitacao, f.risco_fogo, f.potencia_radiativa_fogo, f.dias_sem_chuva,
             row_number() OVER (PARTITION BY d.id_data, l.id_local, hm.id_horario
                                ORDER BY f.precipitacao ASC NULLS LAST, f.risco_fogo ASC NULLS LAST,
                                         f.potencia_radiativa_fogo ASC NULLS LAST, f.dias_sem_chuva ASC NULLS LAST) AS rn
      FROM clean_delivery f
      LEFT JOIN ext_dates d ON d.date_time_iso = f.data_hora
      LEFT JOIN ext_points l ON l.id_municipio = f.id_municipio AND l.sigla_uf = f.sigla_uf AND l.latitude = f.latitude
                            AND l.longitude = f.longitude AND l.bioma = f.bioma
      LEFT JOIN dim_horario_queimada hm ON hm.hora = hour(f.data_hora) AND hm.minuto = minute(f.data_hora))
    WHERE rn = 1)
  SELECT o.* FROM fct_queimada o
  WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.id_data IS NOT DISTINCT FROM o.id_data
                    AND i.id_local IS NOT DISTINCT FROM o.id_local AND i.id_horario IS NOT DISTINCT FROM o.id_horario)
  UNION ALL
  SELECT * FROM incoming)
