-- Rows of the seven rebuilt tables, then of the eight refreshed stored results.
SELECT 'dim_data' AS table_name, count(*) AS row_count FROM dim_data
UNION ALL SELECT 'dim_horario_clima', count(*) FROM dim_horario_clima
UNION ALL SELECT 'dim_horario_queimada', count(*) FROM dim_horario_queimada
UNION ALL SELECT 'dim_local_clima', count(*) FROM dim_local_clima
UNION ALL SELECT 'dim_local_queimada', count(*) FROM dim_local_queimada
UNION ALL SELECT 'fct_queimada', count(*) FROM fct_queimada
UNION ALL SELECT 'fct_clima', count(*) FROM fct_clima
UNION ALL
SELECT 'cube_bioma_risco_fogo_mat' AS table_name, count(*) AS row_count FROM (
  SELECT d.ano, l.bioma, l.nome_uf FROM fct_queimada f JOIN dim_data d ON f.id_data = d.id_data
  JOIN dim_local_queimada l ON f.id_local = l.id_local WHERE f.risco_fogo IS NOT NULL
  GROUP BY GROUPING SETS ((d.ano, l.nome_uf, l.bioma), (d.ano, l.nome_uf), (d.ano, l.bioma), (d.ano)))
UNION ALL SELECT 'rollup_avg_precipitacao_mat', count(*) FROM (
  SELECT d.ano FROM fct_clima f JOIN dim_data d ON f.id_data = d.id_data JOIN dim_local_clima l ON f.id_local = l.id_local
  GROUP BY GROUPING SETS ((d.ano, l.regiao_uf, l.nome_uf, d.mes), (d.ano, l.regiao_uf), ()))
UNION ALL SELECT 'drilldown_count_local_mat', count(*) FROM (
  SELECT DISTINCT l.nome_uf, l.nome_municipio, count(*) OVER (PARTITION BY l.id_municipio) AS a,
         count(*) OVER (PARTITION BY l.sigla_uf) AS b
  FROM fct_queimada f JOIN dim_local_queimada l ON f.id_local = l.id_local)
UNION ALL SELECT 'pivot_query_potencia_mes_uf_mat', count(*) FROM (
  SELECT l.nome_uf, d.mes FROM fct_queimada f JOIN dim_local_queimada l ON f.id_local = l.id_local
  JOIN dim_data d ON f.id_data = d.id_data WHERE f.potencia_radiativa_fogo IS NOT NULL GROUP BY l.nome_uf, d.mes)
UNION ALL SELECT 'slice_precipitacao_estado_mes_setembro_mat', count(*) FROM (
  SELECT l.nome_uf FROM fct_clima f JOIN dim_data d ON f.id_data = d.id_data JOIN dim_local_clima l ON f.id_local = l.id_local
  WHERE d.mes = 9 GROUP BY l.nome_uf)
UNION ALL SELECT 'slice_seca_norte_clima_mat', count(*) FROM (
  SELECT d.dia_ano, l.nome_municipio FROM fct_clima f JOIN dim_data d ON f.id_data = d.id_data
  JOIN dim_local_clima l ON f.id_local = l.id_local WHERE d.mes BETWEEN 7 AND 9 AND l.regiao_uf = 'Norte'
  GROUP BY d.dia_ano, l.nome_municipio)
UNION ALL SELECT 'drill_across_umidade_potencia_mat', count(*) FROM (
  SELECT fa.regiao_uf FROM (SELECT l.regiao_uf, d.trimestre FROM fct_queimada f JOIN dim_local_queimada l ON f.id_local = l.id_local
                            JOIN dim_data d ON f.id_data = d.id_data GROUP BY l.regiao_uf, d.trimestre) fa
  JOIN (SELECT l.regiao_uf, d.trimestre FROM fct_clima f JOIN dim_local_clima l ON f.id_local = l.id_local
        JOIN dim_data d ON f.id_data = d.id_data GROUP BY l.regiao_uf, d.trimestre) wa
  ON fa.regiao_uf = wa.regiao_uf AND fa.trimestre = wa.trimestre)
UNION ALL SELECT 'drill_across_horario_mat', count(*) FROM (
  SELECT wa.hora FROM (SELECT f.id_local, h.hora FROM fct_clima f JOIN dim_local_clima l ON f.id_local = l.id_local
                       JOIN dim_horario_clima h ON f.id_horario = h.id_horario GROUP BY f.id_local, h.hora) wa
  JOIN (SELECT m.id_horario_clima, l.id_local_clima FROM fct_queimada f JOIN dim_horario_queimada m ON f.id_horario = m.id_horario
        JOIN dim_local_queimada l ON f.id_local = l.id_local GROUP BY m.id_horario_clima, l.id_local_clima) fa
  ON wa.id_local = fa.id_local_clima AND wa.hora = fa.id_horario_clima)
