-- Distinct fact keys missing from their dimensions, and the covered share.
SELECT 'fct_queimada' AS table_name, 'id_data' AS column_name, n_distinct, n_missing,
       CASE WHEN n_distinct > 0 THEN 1 - n_missing / n_distinct ELSE 1.0 END AS coverage,
       CASE WHEN n_distinct > 0 THEN 1 - n_missing / n_distinct ELSE 1.0 END >= 1.0 AS passed
FROM (SELECT count(*) AS n_distinct, count(*) FILTER (WHERE v NOT IN (SELECT id_data FROM dim_data WHERE id_data IS NOT NULL)) AS n_missing
      FROM (SELECT DISTINCT id_data AS v FROM fct_queimada WHERE id_data IS NOT NULL))
UNION ALL
SELECT 'fct_queimada' AS table_name, 'id_local' AS column_name, n_distinct, n_missing,
       CASE WHEN n_distinct > 0 THEN 1 - n_missing / n_distinct ELSE 1.0 END AS coverage,
       CASE WHEN n_distinct > 0 THEN 1 - n_missing / n_distinct ELSE 1.0 END >= 1.0 AS passed
FROM (SELECT count(*) AS n_distinct, count(*) FILTER (WHERE v NOT IN (SELECT id_local FROM dim_local_queimada WHERE id_local IS NOT NULL)) AS n_missing
      FROM (SELECT DISTINCT id_local AS v FROM fct_queimada WHERE id_local IS NOT NULL))
UNION ALL
SELECT 'fct_clima' AS table_name, 'id_data' AS column_name, n_distinct, n_missing,
       CASE WHEN n_distinct > 0 THEN 1 - n_missing / n_distinct ELSE 1.0 END AS coverage,
       CASE WHEN n_distinct > 0 THEN 1 - n_missing / n_distinct ELSE 1.0 END >= 0.95 AS passed
FROM (SELECT count(*) AS n_distinct, count(*) FILTER (WHERE v NOT IN (SELECT id_data FROM dim_data WHERE id_data IS NOT NULL)) AS n_missing
      FROM (SELECT DISTINCT id_data AS v FROM fct_clima WHERE id_data IS NOT NULL))
UNION ALL
SELECT 'fct_clima' AS table_name, 'id_local' AS column_name, n_distinct, n_missing,
       CASE WHEN n_distinct > 0 THEN 1 - n_missing / n_distinct ELSE 1.0 END AS coverage,
       CASE WHEN n_distinct > 0 THEN 1 - n_missing / n_distinct ELSE 1.0 END >= 0.95 AS passed
FROM (SELECT count(*) AS n_distinct, count(*) FILTER (WHERE v NOT IN (SELECT id_local FROM dim_local_clima WHERE id_local IS NOT NULL)) AS n_missing
      FROM (SELECT DISTINCT id_local AS v FROM fct_clima WHERE id_local IS NOT NULL))
