-- The municipality directory as code and name, one row per line.
SELECT CAST(id_municipio AS INTEGER) AS id_municipio, nome_municipio FROM municipality_directory
