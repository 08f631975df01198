SELECT ano, mes, sigla_uf, avg(total) AS media_precipitacao_mensal, count(total) AS n_locais
FROM (
  SELECT f.id_local, d.ano, d.mes, l.sigla_uf, sum(f.precipitacao_dia) AS total
  FROM fct_clima f
  JOIN dim_data d ON f.id_data = d.id_data
  JOIN dim_local_clima l ON f.id_local = l.id_local
  GROUP BY f.id_local, d.ano, d.mes, l.sigla_uf)
GROUP BY ano, mes, sigla_uf
