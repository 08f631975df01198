SELECT d.ano, d.mes, l.nome_uf, l.regiao_uf, avg(f.precipitacao_dia) AS media_precipitacao
FROM fct_clima f
JOIN dim_data d ON f.id_data = d.id_data
JOIN dim_local_clima l ON f.id_local = l.id_local
GROUP BY GROUPING SETS ((d.ano, l.regiao_uf, l.nome_uf, d.mes), (d.ano, l.regiao_uf), ())
