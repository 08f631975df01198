SELECT 'uf' AS nivel, d.ano, l.sigla_uf, min(l.nome_uf) AS nome_uf,
       CAST(NULL AS INTEGER) AS id_municipio, CAST(NULL AS VARCHAR) AS nome_municipio, count(*) AS count_focus
FROM fct_queimada f
JOIN dim_local_queimada l ON f.id_local = l.id_local
JOIN dim_data d ON f.id_data = d.id_data
GROUP BY d.ano, l.sigla_uf
UNION ALL
SELECT 'municipio', d.ano, l.sigla_uf, min(l.nome_uf), l.id_municipio, min(l.nome_municipio), count(*)
FROM fct_queimada f
JOIN dim_local_queimada l ON f.id_local = l.id_local
JOIN dim_data d ON f.id_data = d.id_data
GROUP BY d.ano, l.sigla_uf, l.id_municipio
