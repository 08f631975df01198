-- Date keys found in both facts and their share of the fire fact's keys.
SELECT n_fire, n_weather, n_shared, CASE WHEN n_fire > 0 THEN n_shared / n_fire END AS share_of_fire
FROM (SELECT (SELECT count(DISTINCT id_data) FROM fct_queimada) AS n_fire,
             (SELECT count(DISTINCT id_data) FROM fct_clima) AS n_weather,
             (SELECT count(*) FROM (SELECT id_data FROM fct_queimada WHERE id_data IS NOT NULL
                                    INTERSECT SELECT id_data FROM fct_clima WHERE id_data IS NOT NULL)) AS n_shared)
