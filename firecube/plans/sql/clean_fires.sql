SELECT * FROM clean_fires
