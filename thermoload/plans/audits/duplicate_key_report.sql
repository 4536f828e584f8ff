-- uses: silver_weather, silver_demand
SELECT dataset, entity, date, count(*) AS row_count, count(DISTINCT measures) AS distinct_values
FROM (
    SELECT 'weather' AS dataset, station AS entity, date,
        [temp_max_c, temp_min_c, precipitation_mm] AS measures
    FROM silver_weather
    UNION ALL
    SELECT 'demand', region_code, date, [demand_mwh] FROM silver_demand
)
WHERE entity IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
