-- uses: temp_demand_corr
SELECT region, temp_demand_correlation AS correlation, avg(demand_mwh) AS avg_demand
FROM temp_demand_corr JOIN recent_rows USING (region)
GROUP BY ALL
ORDER BY correlation DESC NULLS LAST, region
