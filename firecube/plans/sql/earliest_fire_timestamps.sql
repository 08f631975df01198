-- The 10,000 earliest distinct detection times of the fire fact.
SELECT CAST(row_number() OVER (ORDER BY date_time_iso) AS INTEGER) AS posicao, date_time_iso
FROM (SELECT DISTINCT d.date_time_iso FROM fct_queimada f JOIN dim_data d ON f.id_data = d.id_data
      ORDER BY d.date_time_iso LIMIT 10000)
