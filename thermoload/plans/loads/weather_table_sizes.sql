-- uses: silver_weather, monthly_station_summary, dashboard_recent
SELECT 'bronze_weather' AS table_name, 'bronze' AS layer, count(*) AS row_count,
    count(DISTINCT station) AS station_count, min(date) AS first_date, max(date) AS last_date
FROM weather_daily
UNION ALL
SELECT 'silver_weather', 'silver', count(*), count(DISTINCT station), min(date), max(date)
FROM silver_weather
UNION ALL
SELECT 'monthly_station_summary', 'gold', count(*), count(DISTINCT station),
    min(month_date), max(month_date)
FROM monthly_station_summary
UNION ALL
SELECT 'dashboard_recent', 'gold', count(*), count(DISTINCT station), min(date), max(date)
FROM dashboard_recent
