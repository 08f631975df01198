, fires AS (
  SELECT l.regiao_uf, d.ano * 12 + d.mes - 1 AS m, count(*) AS n
  FROM fct_queimada f JOIN dim_data d USING (id_data) JOIN dim_local_queimada l USING (id_local)
  WHERE l.regiao_uf IS NOT NULL GROUP BY ALL),
months AS (
  SELECT r.regiao_uf, s.m
  FROM (SELECT DISTINCT regiao_uf FROM fires) r,
       (SELECT unnest(generate_series(min(m), max(m))) AS m FROM fires) s),
weather AS (
  SELECT l.regiao_uf, d.mes, d.ano, avg(temperatura) AS t, avg(umidade_relativa) AS h, avg(precipitacao_dia) AS r
  FROM fct_clima f JOIN dim_data d USING (id_data) JOIN dim_local_clima l USING (id_local)
  WHERE l.regiao_uf IS NOT NULL GROUP BY ALL),
yearly AS (
  SELECT regiao_uf, m % 12 + 1 AS mes, m // 12 AS ano, 'count_focus' AS medida, coalesce(n, 0)::DOUBLE AS v
  FROM months LEFT JOIN fires USING (regiao_uf, m)
  UNION ALL SELECT regiao_uf, mes, ano, 'temperatura', t FROM weather
  UNION ALL SELECT regiao_uf, mes, ano, 'umidade_relativa', h FROM weather
  UNION ALL SELECT regiao_uf, mes, ano, 'precipitacao_dia', r FROM weather)
SELECT regiao_uf, mes, medida, count(*) AS n_anos, avg(v) AS media,
       CASE WHEN count(*) > 1 THEN CASE WHEN abs(regr_slope(v, ano)) < 1e-9 THEN 0 ELSE regr_slope(v, ano) END END AS tendencia
FROM yearly WHERE v IS NOT NULL GROUP BY regiao_uf, mes, medida
