-- Cleaned readings, one row per time and municipality (NULL equal to NULL), first by the measures.
SELECT data_hora, id_municipio, sigla_uf, temperatura, umidade_relativa, vento_velocidade, vento_direcao,
       co_ppb, no2_ppb, o3_ppb, pm25_ugm3, so2_ugm3, precipitacao_dia
FROM (SELECT data_hora, id_municipio, sigla_uf, temperatura, umidade_relativa, vento_velocidade,
             CAST(vento_direcao AS DOUBLE) AS vento_direcao, co_ppb, no2_ppb, o3_ppb, pm25_ugm3, so2_ugm3,
             precipitacao_dia,
             row_number() OVER (
        PARTITION BY data_hora, id_municipio, sigla_uf
        ORDER BY temperatura ASC NULLS LAST, umidade_relativa ASC NULLS LAST, vento_velocidade ASC NULLS LAST,
                 vento_direcao ASC NULLS LAST, co_ppb ASC NULLS LAST, no2_ppb ASC NULLS LAST, o3_ppb ASC NULLS LAST,
                 pm25_ugm3 ASC NULLS LAST, so2_ugm3 ASC NULLS LAST, precipitacao_dia ASC NULLS LAST) AS rn
      FROM clean_weather)
WHERE rn = 1
