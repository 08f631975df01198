SELECT * FROM dim_data
