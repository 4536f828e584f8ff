-- uses: region_readings
WITH cells AS (
    SELECT date, energy_region, floor(latitude) AS south, floor(longitude) AS west,
        avg(t) AS avg_temp_c,
        avg(greatest(18 - t, 0)) AS heating_degree_days,
        avg(greatest(t - 18, 0)) AS cooling_degree_days
    FROM region_readings
    GROUP BY ALL
)
SELECT date, energy_region, count(*) AS cell_count,
    weighted_avg(avg_temp_c, cos(radians(south + 0.5))) AS avg_temp_c,
    weighted_avg(heating_degree_days, cos(radians(south + 0.5))) AS heating_degree_days,
    weighted_avg(cooling_degree_days, cos(radians(south + 0.5))) AS cooling_degree_days
FROM cells
GROUP BY date, energy_region
