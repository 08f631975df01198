SELECT d.ano, l.bioma, l.nome_uf, avg(f.risco_fogo) AS media_risco_fogo
FROM fct_queimada f
JOIN dim_data d ON f.id_data = d.id_data
JOIN dim_local_queimada l ON f.id_local = l.id_local
WHERE f.risco_fogo IS NOT NULL
GROUP BY GROUPING SETS ((d.ano, l.nome_uf, l.bioma), (d.ano, l.nome_uf), (d.ano, l.bioma), (d.ano))
