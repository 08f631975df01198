-- Cleaned detections, one row per time and place (NULL equal to NULL), first by the measures.
SELECT data_hora, id_municipio, sigla_uf, latitude, longitude, bioma,
       precipitacao, risco_fogo, potencia_radiativa_fogo, dias_sem_chuva
FROM (SELECT *, row_number() OVER (
        PARTITION BY data_hora, id_municipio, sigla_uf, latitude, longitude, bioma
        ORDER BY precipitacao ASC NULLS LAST, risco_fogo ASC NULLS LAST,
                 potencia_radiativa_fogo ASC NULLS LAST, dias_sem_chuva ASC NULLS LAST) AS rn
      FROM clean_fires)
WHERE rn = 1
