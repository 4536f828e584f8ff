-- uses: market_places
WITH weather_daily AS (FROM weather_forecasts)
SELECT *, coalesce(market, 'OTHER') AS energy_region, (temp_max + temp_min) / 20 AS t
FROM ($checked_weather) LEFT JOIN market_places USING (latitude, longitude)
WHERE failed_rules = '' AND t IS NOT NULL
