SELECT * FROM fct_queimada
