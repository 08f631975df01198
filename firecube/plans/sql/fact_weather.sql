SELECT * FROM fct_clima
