-- Each dated and located fire with the latest reading of its municipality at or before its time.
SELECT f.id_data, f.id_local, f.id_horario, r.ts AS hora_leitura, CAST(floor(date_diff('second', r.ts, f.ts) / 60.0) AS BIGINT) AS idade_minutos,
       r.temperatura, r.umidade_relativa, r.vento_velocidade, r.vento_direcao, r.precipitacao_dia
FROM (SELECT q.*, d.date_time_iso AS ts, l.id_local_clima FROM fct_queimada q JOIN dim_data d ON d.id_data = q.id_data
      JOIN dim_local_queimada l ON l.id_local = q.id_local) f
ASOF LEFT JOIN (SELECT c.*, d.date_time_iso AS ts FROM fct_clima c JOIN dim_data d ON d.id_data = c.id_data) r
  ON r.id_local = f.id_local_clima AND f.ts >= r.ts
