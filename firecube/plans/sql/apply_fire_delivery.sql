-- Rows of the seven tables and eight stored results after merging the later delivery, with rows added and changed.
SELECT * FROM (WITH new_dates AS ({{dim_date_append}}), new_points AS ({{dim_fire_location_append}}),
  new_fires AS ({{fire_fact_upsert}}),
  both_fires AS (
    SELECT f.stored IS NULL AS added, f.stored AND (
             f.precipitacao IS DISTINCT FROM n.precipitacao OR f.risco_fogo IS DISTINCT FROM n.risco_fogo
             OR f.potencia_radiativa_fogo IS DISTINCT FROM n.potencia_radiativa_fogo
             OR f.dias_sem_chuva IS DISTINCT FROM n.dias_sem_chuva) AS changed
    FROM new_fires n LEFT JOIN (SELECT *, true AS stored FROM fct_queimada) f
      ON f.id_data IS NOT DISTINCT FROM n.id_data AND f.id_local IS NOT DISTINCT FROM n.id_local
     AND f.id_horario IS NOT DISTINCT FROM n.id_horario)
  SELECT 'dim_data' AS table_name, (SELECT count(*) FROM new_dates) AS row_count,
         (SELECT count(*) FROM new_dates) - (SELECT count(*) FROM dim_data) AS n_added, 0::BIGINT AS n_changed
  UNION ALL SELECT 'dim_local_queimada', (SELECT count(*) FROM new_points),
         (SELECT count(*) FROM new_points) - (SELECT count(*) FROM dim_local_queimada), 0
  UNION ALL SELECT 'fct_queimada', count(*), count(*) FILTER (added), count(*) FILTER (changed) FROM both_fires
  UNION ALL SELECT 'dim_horario_clima', count(*), 0, 0 FROM dim_horario_clima
  UNION ALL SELECT 'dim_horario_queimada', count(*), 0, 0 FROM dim_horario_queimada
  UNION ALL SELECT 'dim_local_clima', count(*), 0, 0 FROM dim_local_clima
  UNION ALL SELECT 'fct_clima', count(*), 0, 0 FROM fct_clima
  UNION ALL SELECT view_name, row_count, NULL, NULL FROM (
    WITH dim_data AS (SELECT * FROM new_dates), dim_local_queimada AS (SELECT * FROM new_points),
         fct_queimada AS (SELECT * FROM new_fires)
    {{materialize_olap_views}}))
