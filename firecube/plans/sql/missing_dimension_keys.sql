-- Distinct fact key values that their dimension lacks.
SELECT DISTINCT 'fct_queimada' AS table_name, 'id_data' AS column_name, id_data AS missing_key FROM fct_queimada
WHERE id_data IS NOT NULL AND id_data NOT IN (SELECT id_data FROM dim_data)
UNION ALL
SELECT DISTINCT 'fct_queimada', 'id_local', id_local FROM fct_queimada
WHERE id_local IS NOT NULL AND id_local NOT IN (SELECT id_local FROM dim_local_queimada)
UNION ALL
SELECT DISTINCT 'fct_clima', 'id_data', id_data FROM fct_clima
WHERE id_data IS NOT NULL AND id_data NOT IN (SELECT id_data FROM dim_data)
UNION ALL
SELECT DISTINCT 'fct_clima', 'id_local', id_local FROM fct_clima
WHERE id_local IS NOT NULL AND id_local NOT IN (SELECT id_local FROM dim_local_clima)
