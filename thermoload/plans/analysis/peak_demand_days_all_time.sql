-- uses: weather_energy_joined
-- The limits of the conditions are in degrees Fahrenheit.
SELECT region, date, avg_temp_f, demand_mwh,
    CASE
        WHEN avg_temp_f < 32 THEN 'Extreme Cold'
        WHEN avg_temp_f <= 90 THEN 'Moderate'
        ELSE 'Extreme Heat'
    END AS condition
FROM weather_energy_joined
ORDER BY demand_mwh DESC, region, date
LIMIT 20
