-- uses: weather_energy_joined
SELECT region, year(date)::INT AS year, quarter(date)::INT AS quarter,
    avg(avg_temp_f::DECIMAL(9, 1)) AS avg_temp_f,
    avg(demand_mwh) AS avg_demand_mwh,
    min(demand_mwh) AS min_demand_mwh,
    max(demand_mwh) AS max_demand_mwh,
    sum(heating_degree_days::DECIMAL(9, 1))::DOUBLE AS total_hdd,
    sum(cooling_degree_days::DECIMAL(9, 1))::DOUBLE AS total_cdd
FROM weather_energy_joined
WHERE year(date) >= 2022
GROUP BY ALL
ORDER BY ALL
