-- The fire location dimension plus the unseen points of the later delivery.
SELECT * FROM (WITH ext_points AS (
    SELECT * FROM dim_local_queimada
    UNION ALL
    SELECT CAST((SELECT coalesce(max(id_local), -1) FROM dim_local_queimada)
                + row_number() OVER (ORDER BY p.id_municipio NULLS FIRST, p.sigla_uf NULLS FIRST, p.latitude NULLS FIRST,
                                     p.longitude NULLS FIRST, p.bioma NULLS FIRST) AS INTEGER) AS id_local,
           s.regiao AS regiao_uf, p.sigla_uf, s.nome AS nome_uf, m.nome_municipio, p.id_municipio,
           c.id_local AS id_local_clima, p.latitude, p.longitude, p.bioma
    FROM (SELECT id_municipio, sigla_uf, bioma, latitude, longitude FROM clean_delivery
          EXCEPT SELECT id_municipio, sigla_uf, bioma, latitude, longitude FROM dim_local_queimada) p
    LEFT JOIN municipalities m ON m.id_municipio = p.id_municipio
    LEFT JOIN states s ON s.sigla = p.sigla_uf
    LEFT JOIN dim_local_clima c ON c.id_municipio = p.id_municipio AND c.sigla_uf = p.sigla_uf)
  SELECT * FROM ext_points)
