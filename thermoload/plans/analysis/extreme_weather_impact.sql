-- uses: recent_rows
-- The limits of the categories are in degrees Fahrenheit.
WITH categories AS (
    SELECT region,
        CASE
            WHEN avg_temp_f < 20 THEN 'Extreme Cold'
            WHEN avg_temp_f <= 95 THEN 'Normal'
            ELSE 'Extreme Heat'
        END AS weather_category,
        count(*) AS days, avg(demand_mwh::DECIMAL(18, 9)) AS mean, max(demand_mwh) AS peak
    FROM recent_rows
    GROUP BY ALL
)
SELECT region, weather_category, days,
    round(mean::DECIMAL(30, 9))::DOUBLE AS avg_demand_mwh,
    round(peak) AS max_demand_mwh,
    round((mean - mean_of_means)::DECIMAL(30, 8))::DOUBLE AS demand_vs_regional_avg
FROM categories
JOIN (SELECT region, avg(mean) AS mean_of_means FROM categories GROUP BY ALL) USING (region)
ORDER BY ALL
