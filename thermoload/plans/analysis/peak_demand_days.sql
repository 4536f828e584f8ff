-- uses: recent_rows
-- The limits of the temperature classes are in degrees Fahrenheit.
SELECT region, date, avg_temp_f, demand_mwh, heating_degree_days, cooling_degree_days,
    CASE
        WHEN avg_temp_f < 32 THEN 'Extreme Cold'
        WHEN avg_temp_f < 50 THEN 'Cold'
        WHEN avg_temp_f <= 75 THEN 'Moderate'
        WHEN avg_temp_f <= 90 THEN 'Hot'
        ELSE 'Extreme Heat'
    END AS temp_category
FROM recent_rows
ORDER BY demand_mwh DESC, region, date
LIMIT 50
