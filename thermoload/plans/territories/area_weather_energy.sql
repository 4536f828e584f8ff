-- uses: readings, station_area_map, silver_demand
WITH region_readings AS (
    SELECT readings.*, region_code AS energy_region
    FROM readings JOIN station_area_map USING (station, latitude, longitude)
    WHERE year(date) >= 2020
),
regional_daily_weather AS ($regional_daily_weather)
FROM ($weather_energy_joined)
