-- uses: recent_rows
SELECT region,
    round(avg(demand_per_hdd)) AS avg_demand_per_hdd,
    round(avg(demand_per_cdd)) AS avg_demand_per_cdd,
    round(avg(demand_mwh::DECIMAL(18, 9))::DECIMAL(30, 9))::DOUBLE AS avg_total_demand,
    count(*) AS days_analyzed
FROM recent_rows
WHERE heating_degree_days + cooling_degree_days > 0
GROUP BY ALL
ORDER BY ALL
