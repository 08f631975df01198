-- Fires and total fire power per calendar day and state.
SELECT CAST(data_hora AS DATE) AS dia, sigla_uf, count(*) AS n_focos, sum(potencia_radiativa_fogo) AS soma_potencia
FROM clean_fires
WHERE data_hora IS NOT NULL
GROUP BY CAST(data_hora AS DATE), sigla_uf
