-- uses: bronze_demand, newest_demand
FROM newest_demand
UNION ALL
SELECT region_code, date, data_type, demand_mwh, NULL
FROM bronze_demand ANTI JOIN newest_demand USING (region_code, date, data_type)
