-- uses: weather_energy_joined
-- The analytical table from 2023 on, with each row's place in its region's series.
SELECT *, row_number() OVER (PARTITION BY region ORDER BY date, demand_mwh) AS place
FROM weather_energy_joined
WHERE year(date) >= 2023
