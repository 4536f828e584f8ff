-- uses: market_places
WITH weather_daily AS (SELECT DISTINCT * FROM weather_updates WHERE change_type = 'upsert')
SELECT update_id, station, date, coalesce(market, 'OTHER') AS energy_region,
    temp_max / 10 AS temp_max_c, temp_min / 10 AS temp_min_c,
    precipitation / 10 AS precipitation_mm, snowfall / 10 AS snowfall_cm,
    snow_depth AS snow_depth_mm,
    list_count([temp_max, temp_min, precipitation])::INT AS data_quality_score,
    (make_timestamp(epoch_us(received_at))::DATE - date)::INT AS days_late
FROM ($checked_weather) LEFT JOIN market_places USING (latitude, longitude)
WHERE failed_rules = ''
