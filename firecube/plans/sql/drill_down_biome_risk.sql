SELECT CAST(1 AS INTEGER) AS nivel, d.ano, l.sigla_uf, CAST(NULL AS INTEGER) AS id_municipio,
       CAST(NULL AS VARCHAR) AS bioma, avg(f.risco_fogo) AS media_risco_fogo, count(*) AS n_focos
FROM fct_queimada f
JOIN dim_local_queimada l ON f.id_local = l.id_local
JOIN dim_data d ON f.id_data = d.id_data
GROUP BY d.ano, l.sigla_uf
UNION ALL
SELECT 2, d.ano, l.sigla_uf, l.id_municipio, NULL, avg(f.risco_fogo), count(*)
FROM fct_queimada f
JOIN dim_local_queimada l ON f.id_local = l.id_local
JOIN dim_data d ON f.id_data = d.id_data
GROUP BY d.ano, l.sigla_uf, l.id_municipio
UNION ALL
SELECT 3, d.ano, l.sigla_uf, l.id_municipio, l.bioma, avg(f.risco_fogo), count(*)
FROM fct_queimada f
JOIN dim_local_queimada l ON f.id_local = l.id_local
JOIN dim_data d ON f.id_data = d.id_data
GROUP BY d.ano, l.sigla_uf, l.id_municipio, l.bioma
