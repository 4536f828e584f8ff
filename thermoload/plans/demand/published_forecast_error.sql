-- uses: bronze_demand
WITH pairs AS (
    SELECT region_code, date,
        avg(demand_mwh) FILTER (data_type = 'D') AS actual,
        avg(demand_mwh) FILTER (data_type = 'DF') - actual AS miss
    FROM bronze_demand
    WHERE demand_mwh > 0 AND demand_mwh < 1000000 AND year(date) BETWEEN 2020 AND 2024
    GROUP BY region_code, date
)
SELECT region_code, year(date)::INT AS year, count(*) AS days, avg(miss) AS bias_mwh,
    avg(abs(miss)) AS mae_mwh, avg(abs(miss)) / avg(actual) AS relative_error
FROM pairs
WHERE region_code IS NOT NULL AND miss IS NOT NULL
GROUP BY ALL
