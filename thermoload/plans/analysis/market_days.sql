-- uses: weather_energy_joined
-- The analytical table with one row per region and date.
SELECT region, date, avg_temp_f, heating_degree_days, cooling_degree_days,
    avg(demand_mwh) AS demand_mwh
FROM weather_energy_joined
GROUP BY ALL
