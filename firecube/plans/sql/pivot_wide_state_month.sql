SELECT l.nome_uf,
       sum(CASE WHEN d.mes = 1 THEN f.potencia_radiativa_fogo END) AS mes_01,
       sum(CASE WHEN d.mes = 2 THEN f.potencia_radiativa_fogo END) AS mes_02,
       sum(CASE WHEN d.mes = 3 THEN f.potencia_radiativa_fogo END) AS mes_03,
       sum(CASE WHEN d.mes = 4 THEN f.potencia_radiativa_fogo END) AS mes_04,
       sum(CASE WHEN d.mes = 5 THEN f.potencia_radiativa_fogo END) AS mes_05,
       sum(CASE WHEN d.mes = 6 THEN f.potencia_radiativa_fogo END) AS mes_06,
       sum(CASE WHEN d.mes = 7 THEN f.potencia_radiativa_fogo END) AS mes_07,
       sum(CASE WHEN d.mes = 8 THEN f.potencia_radiativa_fogo END) AS mes_08,
       sum(CASE WHEN d.mes = 9 THEN f.potencia_radiativa_fogo END) AS mes_09,
       sum(CASE WHEN d.mes = 10 THEN f.potencia_radiativa_fogo END) AS mes_10,
       sum(CASE WHEN d.mes = 11 THEN f.potencia_radiativa_fogo END) AS mes_11,
       sum(CASE WHEN d.mes = 12 THEN f.potencia_radiativa_fogo END) AS mes_12
FROM fct_queimada f
JOIN dim_local_queimada l ON f.id_local = l.id_local
JOIN dim_data d ON f.id_data = d.id_data
GROUP BY l.nome_uf
