SELECT d.dia_ano, h.hora, l.nome_municipio,
       avg(f.co_ppb) AS media_co_ppb, avg(f.pm25_ugm3) AS media_pm25_ugm3, avg(f.o3_ppb) AS media_o3_ppb
FROM fct_clima f
JOIN dim_data d ON f.id_data = d.id_data
JOIN dim_local_clima l ON f.id_local = l.id_local
JOIN dim_horario_clima h ON f.id_horario = h.id_horario
WHERE d.mes BETWEEN 7 AND 9 AND l.regiao_uf = 'Norte' AND h.hora BETWEEN 12 AND 18
GROUP BY d.dia_ano, h.hora, l.nome_municipio
