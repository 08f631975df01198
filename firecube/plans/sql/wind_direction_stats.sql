SELECT s.sigla_uf, s.mes, s.n,
       CASE WHEN sqrt(s.ss * s.ss + s.cc * s.cc) < 1e-9 * s.n THEN NULL
            WHEN abs(((degrees(atan2(s.ss, s.cc)) % 360) + 360) % 360 - 360) < 1e-9 THEN 0.0
            ELSE ((degrees(atan2(s.ss, s.cc)) % 360) + 360) % 360 END AS direcao_circular,
       m.direcao_moda
FROM (
  SELECT l.sigla_uf, d.mes, count(*) AS n,
         sum(sin(radians(f.vento_direcao))) AS ss, sum(cos(radians(f.vento_direcao))) AS cc
  FROM fct_clima f
  JOIN dim_local_clima l ON f.id_local = l.id_local
  JOIN dim_data d ON f.id_data = d.id_data
  WHERE f.vento_direcao IS NOT NULL
  GROUP BY l.sigla_uf, d.mes) s
JOIN (
  SELECT sigla_uf, mes, vento_direcao AS direcao_moda FROM (
    SELECT sigla_uf, mes, vento_direcao,
           row_number() OVER (PARTITION BY sigla_uf, mes ORDER BY cnt DESC, vento_direcao ASC) AS rn
    FROM (
      SELECT l.sigla_uf, d.mes, f.vento_direcao, count(*) AS cnt
      FROM fct_clima f
      JOIN dim_local_clima l ON f.id_local = l.id_local
      JOIN dim_data d ON f.id_data = d.id_data
      WHERE f.vento_direcao IS NOT NULL
      GROUP BY l.sigla_uf, d.mes, f.vento_direcao))
  WHERE rn = 1) m
ON s.sigla_uf IS NOT DISTINCT FROM m.sigla_uf AND s.mes = m.mes
