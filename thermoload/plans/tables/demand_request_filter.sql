-- uses: bronze_demand, markets
FROM bronze_demand
WHERE region_code IN (SELECT code FROM markets)
    AND data_type = 'D'
    AND year(date) BETWEEN 2020 AND 2024
ORDER BY region_code, date
