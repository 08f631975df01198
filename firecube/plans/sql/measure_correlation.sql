SELECT par, n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN greatest(-1.0, least(1.0, cxy / sqrt(vx * vy))) END AS correlacao
FROM (
  SELECT 'potencia_vs_dias_sem_chuva' AS par, count(*) AS n,
         covar_samp(potencia_radiativa_fogo, dias_sem_chuva) AS cxy,
         var_samp(potencia_radiativa_fogo) AS vx, var_samp(dias_sem_chuva) AS vy
  FROM fct_queimada
  WHERE potencia_radiativa_fogo IS NOT NULL AND dias_sem_chuva IS NOT NULL
  UNION ALL
  SELECT 'potencia_vs_risco_fogo', count(*), covar_samp(potencia_radiativa_fogo, risco_fogo),
         var_samp(potencia_radiativa_fogo), var_samp(risco_fogo)
  FROM fct_queimada
  WHERE potencia_radiativa_fogo IS NOT NULL AND risco_fogo IS NOT NULL
  UNION ALL
  SELECT 'potencia_vs_umidade', count(*), covar_samp(p.potencia_radiativa_fogo, w.umidade_relativa),
         var_samp(p.potencia_radiativa_fogo), var_samp(w.umidade_relativa)
  FROM (
    SELECT f.potencia_radiativa_fogo, l.id_local_clima, date_trunc('hour', d.date_time_iso) AS hora_inicio
    FROM fct_queimada f
    JOIN dim_data d ON f.id_data = d.id_data
    JOIN dim_local_queimada l ON f.id_local = l.id_local
    WHERE l.id_local_clima IS NOT NULL) p
  JOIN (
    SELECT f.id_local, d.date_time_iso, f.umidade_relativa
    FROM fct_clima f
    JOIN dim_data d ON f.id_data = d.id_data) w
  ON w.id_local = p.id_local_clima AND w.date_time_iso = p.hora_inicio
  WHERE p.potencia_radiativa_fogo IS NOT NULL AND w.umidade_relativa IS NOT NULL)
