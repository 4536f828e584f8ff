-- uses: silver_demand
SELECT region_code, date, year(date)::INT AS year, month(date)::INT AS month,
    avg(demand_mwh::DECIMAL(18, 9)) AS mwh
FROM silver_demand
WHERE region_code IS NOT NULL AND year(date) BETWEEN 2020 AND 2024
GROUP BY ALL
