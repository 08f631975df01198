SELECT l.nome_uf, d.mes, avg(f.potencia_radiativa_fogo) AS media_potencia
FROM fct_queimada f
JOIN dim_local_queimada l ON f.id_local = l.id_local
JOIN dim_data d ON f.id_data = d.id_data
WHERE f.potencia_radiativa_fogo IS NOT NULL
GROUP BY l.nome_uf, d.mes
