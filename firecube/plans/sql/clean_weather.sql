SELECT * FROM clean_weather
