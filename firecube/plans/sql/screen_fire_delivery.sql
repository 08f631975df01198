-- Delivery rows with a faulty value, and the names of their faulty columns.
SELECT * FROM (
  SELECT *, concat_ws(',',
    CASE WHEN data_hora IS NULL THEN 'data_hora' END,
    CASE WHEN bioma IS NULL OR bioma NOT IN ('Amazônia', 'Cerrado', 'Mata Atlântica', 'Caatinga', 'Pampa', 'Pantanal') THEN 'bioma' END,
    CASE WHEN sigla_uf IS NULL OR length(sigla_uf) <> 2 THEN 'sigla_uf' END,
    CASE WHEN id_municipio IS NULL OR NOT regexp_full_match(trim(id_municipio), '[+-]?[0-9]+') THEN 'id_municipio' END,
    CASE WHEN latitude IS NULL OR NOT latitude BETWEEN -34 AND 6 THEN 'latitude' END,
    CASE WHEN longitude IS NULL OR NOT longitude BETWEEN -74 AND -34 THEN 'longitude' END,
    CASE WHEN dias_sem_chuva <> -999 AND (dias_sem_chuva < 0 OR isnan(dias_sem_chuva)) THEN 'dias_sem_chuva' END,
    CASE WHEN precipitacao < 0 OR isnan(precipitacao) THEN 'precipitacao' END,
    CASE WHEN risco_fogo <> -999 AND (risco_fogo < 0 OR isnan(risco_fogo)) THEN 'risco_fogo' END,
    CASE WHEN NOT potencia_radiativa_fogo BETWEEN -10 AND 10000 THEN 'potencia_radiativa_fogo' END) AS falhas
  FROM fire_delivery)
WHERE falhas <> ''
