-- Key triples that occur more than once in either fact (NULL equal to NULL), with their counts.
SELECT 'fct_queimada' AS table_name, id_data, id_local, id_horario, count(*) AS n
FROM fct_queimada GROUP BY id_data, id_local, id_horario HAVING count(*) > 1
UNION ALL
SELECT 'fct_clima', id_data, id_local, id_horario, count(*)
FROM fct_clima GROUP BY id_data, id_local, id_horario HAVING count(*) > 1
