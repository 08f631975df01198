SELECT fa.regiao_uf, fa.trimestre, fa.media_potencia_radiativa_fogo, wa.media_umidade_relativa
FROM (
  SELECT l.regiao_uf, d.trimestre, avg(f.potencia_radiativa_fogo) AS media_potencia_radiativa_fogo
  FROM fct_queimada f
  JOIN dim_local_queimada l ON f.id_local = l.id_local
  JOIN dim_data d ON f.id_data = d.id_data
  GROUP BY l.regiao_uf, d.trimestre) fa
JOIN (
  SELECT l.regiao_uf, d.trimestre, avg(f.umidade_relativa) AS media_umidade_relativa
  FROM fct_clima f
  JOIN dim_local_clima l ON f.id_local = l.id_local
  JOIN dim_data d ON f.id_data = d.id_data
  GROUP BY l.regiao_uf, d.trimestre) wa
ON fa.regiao_uf = wa.regiao_uf AND fa.trimestre = wa.trimestre
