, fires AS (
  SELECT DISTINCT l.id_local_clima AS id_local, d.date_time_iso AS t
  FROM fct_queimada f JOIN dim_data d USING (id_data) JOIN dim_local_queimada l USING (id_local)),
readings AS (
  SELECT f.id_local, d.mes, f.pm25_ugm3 AS pm25, f.co_ppb AS co, f.o3_ppb AS o3,
         coalesce(x.t > d.date_time_iso - INTERVAL 24 HOUR, false) AS near
  FROM fct_clima f JOIN dim_data d USING (id_data) JOIN dim_local_clima l USING (id_local)
  ASOF LEFT JOIN fires x ON x.id_local = f.id_local AND x.t <= d.date_time_iso)
SELECT id_local, mes, count(*) FILTER (near) AS n_com_focos, count(*) FILTER (NOT near) AS n_sem_focos,
       avg(pm25) FILTER (near) AS pm25_com_focos, avg(pm25) FILTER (NOT near) AS pm25_sem_focos,
       avg(co) FILTER (near) AS co_com_focos, avg(co) FILTER (NOT near) AS co_sem_focos,
       avg(o3) FILTER (near) AS o3_com_focos, avg(o3) FILTER (NOT near) AS o3_sem_focos
FROM readings GROUP BY id_local, mes
