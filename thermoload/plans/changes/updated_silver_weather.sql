-- uses: weather_upsert
WITH weather_daily AS (FROM weather_upsert),
checked_weather AS ($checked_weather)
FROM ($silver_weather)
