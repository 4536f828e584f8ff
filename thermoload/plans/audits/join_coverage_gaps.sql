-- uses: weather_energy_joined, markets
WITH calendar AS (
    SELECT code AS region, DATE '2020-01-01' + unnest(range(1827))::INT AS date FROM markets
)
SELECT region, date_trunc('month', date)::DATE AS month_date, count(*) AS calendar_days,
    count(*) FILTER (station_count IS NULL) AS days_without_weather,
    count(*) FILTER (station_count < 5) AS days_too_few_stations,
    count(*) FILTER (has_demand IS NULL) AS days_without_demand,
    count(is_joined) AS days_joined
FROM calendar
LEFT JOIN (SELECT energy_region AS region, date, station_count FROM regional_daily_weather)
    USING (region, date)
LEFT JOIN (SELECT DISTINCT region_code AS region, date, true AS has_demand FROM silver_demand)
    USING (region, date)
LEFT JOIN (SELECT DISTINCT region, date, true AS is_joined FROM weather_energy_joined)
    USING (region, date)
GROUP BY ALL
