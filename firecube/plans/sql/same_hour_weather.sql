SELECT fa.id_local_clima, fa.hora_inicio, fa.count_focus,
       w.temperatura, w.umidade_relativa, w.pm25_ugm3, w.precipitacao_dia
FROM (
  SELECT l.id_local_clima, date_trunc('hour', d.date_time_iso) AS hora_inicio, count(*) AS count_focus
  FROM fct_queimada f
  JOIN dim_data d ON f.id_data = d.id_data
  JOIN dim_local_queimada l ON f.id_local = l.id_local
  WHERE l.id_local_clima IS NOT NULL
  GROUP BY l.id_local_clima, date_trunc('hour', d.date_time_iso)) fa
JOIN (
  SELECT f.id_local, d.date_time_iso, f.temperatura, f.umidade_relativa, f.pm25_ugm3, f.precipitacao_dia
  FROM fct_clima f
  JOIN dim_data d ON f.id_data = d.id_data) w
ON w.id_local = fa.id_local_clima AND w.date_time_iso = fa.hora_inicio
