-- uses: market_places
SELECT station, latitude, longitude, coalesce(market, 'OTHER') AS energy_region,
    count(*) AS observations
FROM weather_daily LEFT JOIN market_places USING (latitude, longitude)
GROUP BY ALL
