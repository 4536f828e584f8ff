-- uses: recent_rows
-- DuckDB gives NaN where one side is constant.
SELECT region,
    nullif(corr(avg_temp_c, demand_mwh), 'NaN') AS temp_demand_correlation,
    nullif(corr(heating_degree_days, demand_mwh), 'NaN') AS hdd_demand_correlation,
    nullif(corr(cooling_degree_days, demand_mwh), 'NaN') AS cdd_demand_correlation,
    count(*) AS days_analyzed
FROM recent_rows
GROUP BY region
ORDER BY region
