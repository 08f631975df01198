SELECT ano, mes, sigla_uf, avg(CAST(maximo AS DOUBLE)) AS media_dias_sem_chuva, count(maximo) AS n_locais
FROM (
  SELECT f.id_local, d.ano, d.mes, l.sigla_uf, max(f.dias_sem_chuva) AS maximo
  FROM fct_queimada f
  JOIN dim_data d ON f.id_data = d.id_data
  JOIN dim_local_queimada l ON f.id_local = l.id_local
  GROUP BY f.id_local, d.ano, d.mes, l.sigla_uf)
GROUP BY ano, mes, sigla_uf
