-- Linked rows agree across the two stars.
SELECT 'dim_local_queimada' AS table_name, 'link_agrees' AS check_name, 'id_municipio,sigla_uf' AS column_name, CAST(count(*) FILTER (WHERE q.id_municipio IS DISTINCT FROM c.id_municipio OR q.sigla_uf IS DISTINCT FROM c.sigla_uf) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE q.id_municipio IS DISTINCT FROM c.id_municipio OR q.sigla_uf IS DISTINCT FROM c.sigla_uf) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE q.id_municipio IS DISTINCT FROM c.id_municipio OR q.sigla_uf IS DISTINCT FROM c.sigla_uf) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_local_queimada q JOIN dim_local_clima c ON q.id_local_clima = c.id_local
UNION ALL
SELECT 'dim_horario_queimada' AS table_name, 'link_agrees' AS check_name, 'hora' AS column_name, CAST(count(*) FILTER (WHERE q.hora IS DISTINCT FROM c.hora) AS DOUBLE) AS observed, '= 0' AS threshold, coalesce((CAST(count(*) FILTER (WHERE q.hora IS DISTINCT FROM c.hora) AS DOUBLE)) >= 0.0 AND (CAST(count(*) FILTER (WHERE q.hora IS DISTINCT FROM c.hora) AS DOUBLE)) <= 0.0, false) AS passed FROM dim_horario_queimada q JOIN dim_horario_clima c ON q.id_horario_clima = c.id_horario
