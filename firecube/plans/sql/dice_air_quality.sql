SELECT d.dia_ano, l.nome_municipio,
       avg(f.co_ppb) AS media_co_ppb, avg(f.pm25_ugm3) AS media_pm25_ugm3, avg(f.o3_ppb) AS media_o3_ppb
FROM fct_clima f
JOIN dim_data d ON f.id_data = d.id_data
JOIN dim_local_clima l ON f.id_local = l.id_local
WHERE d.mes BETWEEN 7 AND 9 AND l.regiao_uf = 'Norte'
GROUP BY d.dia_ano, l.nome_municipio
