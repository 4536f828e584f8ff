-- uses: weather_table_sizes, monthly_region_demand, weather_energy_joined
SELECT * EXCLUDE (station_count) FROM weather_table_sizes
UNION ALL
SELECT 'silver_demand', 'silver', count(*), min(date), max(date) FROM silver_demand
UNION ALL
SELECT 'monthly_region_demand', 'gold', count(*), min(month_date), max(month_date)
FROM monthly_region_demand
UNION ALL
SELECT 'regional_daily_weather', 'gold', count(*), min(date), max(date) FROM regional_daily_weather
UNION ALL
SELECT 'weather_energy_joined', 'gold', count(*), min(date), max(date) FROM weather_energy_joined
