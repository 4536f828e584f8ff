-- uses: daily_demand
WITH months AS (
    SELECT region_code, year, month, count(*) AS days, avg(mwh) AS avg_demand_mwh
    FROM daily_demand
    GROUP BY ALL
)
SELECT *, avg_demand_mwh / prior_avg_demand_mwh AS growth_factor
FROM months
LEFT JOIN (
    SELECT region_code, year + 1 AS year, month, avg_demand_mwh AS prior_avg_demand_mwh FROM months
) USING (region_code, year, month)
