-- uses: updated_silver_weather
WITH silver_weather AS (FROM updated_silver_weather)
SELECT *, (station, month_date) IN (
    SELECT (station, date_trunc('month', date)::DATE)
    FROM weather_updates
    WHERE change_type IN ('upsert', 'delete')
) AS is_refreshed
FROM ($monthly_station_summary)
