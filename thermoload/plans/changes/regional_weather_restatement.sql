-- uses: regional_daily_weather, updated_silver_weather
WITH restated AS (
    WITH silver_weather AS (FROM updated_silver_weather),
    readings AS ($readings),
    region_readings AS ($region_readings)
    FROM ($regional_daily_weather)
)
SELECT date, energy_region,
    CASE WHEN was.station_count IS NULL THEN 'added' WHEN now.station_count IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    was.station_count AS old_station_count, now.station_count AS new_station_count,
    was.avg_temp_c AS old_avg_temp_c, now.avg_temp_c AS new_avg_temp_c,
    was.heating_degree_days AS old_hdd, now.heating_degree_days AS new_hdd,
    was.cooling_degree_days AS old_cdd, now.cooling_degree_days AS new_cdd
FROM regional_daily_weather AS was FULL JOIN restated AS now USING (date, energy_region)
WHERE (old_station_count, old_avg_temp_c, old_hdd, old_cdd)
    IS DISTINCT FROM (new_station_count, new_avg_temp_c, new_hdd, new_cdd)
