-- uses: market_days
WITH extreme_days AS (
    SELECT *, if(avg_temp_f < 20, 'Extreme Cold', 'Extreme Heat') AS weather_category,
        date - (row_number() OVER (PARTITION BY region, avg_temp_f < 20 ORDER BY date))::INT AS run
    FROM market_days
    WHERE avg_temp_f NOT BETWEEN 20 AND 95
),
runs AS (
    SELECT region, weather_category, min(date) AS start_date, max(date) AS end_date,
        count(*) AS days, avg(demand_mwh) AS avg_demand_mwh, max(demand_mwh) AS peak_demand_mwh
    FROM extreme_days
    GROUP BY region, weather_category, run
    HAVING count(*) >= 2
)
SELECT runs.*, avg(demand_mwh) AS baseline_mwh, avg_demand_mwh / avg(demand_mwh) AS demand_ratio
FROM runs
LEFT JOIN market_days ON market_days.region = runs.region AND start_date - date BETWEEN 1 AND 7
GROUP BY 1, 2, 3, 4, 5, 6, 7
