SELECT * FROM dim_local_queimada
