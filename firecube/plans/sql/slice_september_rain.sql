SELECT CAST(9 AS INTEGER) AS mes, l.nome_uf, avg(f.precipitacao_dia) AS media_precipitacao
FROM fct_clima f
JOIN dim_data d ON f.id_data = d.id_data
JOIN dim_local_clima l ON f.id_local = l.id_local
WHERE d.mes = 9
GROUP BY l.nome_uf
ORDER BY media_precipitacao DESC NULLS FIRST
