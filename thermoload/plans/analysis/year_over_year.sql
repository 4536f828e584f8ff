-- uses: weather_energy_joined
SELECT region, year(date)::INT AS year,
    round(avg(avg_temp_c)::DECIMAL(30, 9), 1)::DOUBLE AS avg_temp_c,
    round(avg(demand_mwh::DECIMAL(18, 9))::DECIMAL(30, 9))::DOUBLE AS avg_demand_mwh,
    round(sum(heating_degree_days::DECIMAL(9, 1)))::DOUBLE AS total_hdd,
    round(sum(cooling_degree_days::DECIMAL(9, 1)))::DOUBLE AS total_cdd
FROM weather_energy_joined
GROUP BY ALL
ORDER BY ALL
