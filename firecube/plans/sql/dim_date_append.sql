-- The date dimension plus the unseen timestamps of the later delivery.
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
          WHERE data_hora IS NOT NULL AND data_hora NOT IN (SELECT date_time_iso FROM dim_data)))
  SELECT * FROM ext_dates)
