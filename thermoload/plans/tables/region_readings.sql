-- uses: readings, market_places
SELECT readings.*, market AS energy_region
FROM readings JOIN market_places USING (latitude, longitude)
WHERE year(date) >= 2020
