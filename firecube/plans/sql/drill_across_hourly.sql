SELECT wa.hora, wa.nome_municipio || '/' || wa.sigla_uf AS nome_municipio, fa.count_focus,
       wa.media_pm25_ugm3, wa.media_temperature
FROM (
  SELECT f.id_local, h.hora, l.nome_municipio, l.sigla_uf,
         avg(f.pm25_ugm3) AS media_pm25_ugm3, avg(f.temperatura) AS media_temperature
  FROM fct_clima f
  JOIN dim_local_clima l ON f.id_local = l.id_local
  JOIN dim_horario_clima h ON f.id_horario = h.id_horario
  GROUP BY f.id_local, h.hora, l.nome_municipio, l.sigla_uf) wa
JOIN (
  SELECT m.id_horario_clima, l.id_local_clima, count(*) AS count_focus
  FROM fct_queimada f
  JOIN dim_horario_queimada m ON f.id_horario = m.id_horario
  JOIN dim_local_queimada l ON f.id_local = l.id_local
  GROUP BY m.id_horario_clima, l.id_local_clima) fa
ON wa.id_local = fa.id_local_clima AND wa.hora = fa.id_horario_clima
