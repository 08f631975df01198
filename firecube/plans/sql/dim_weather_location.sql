SELECT * FROM dim_local_clima
