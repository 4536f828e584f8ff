-- uses: recent_rows
-- The limits of the rain classes are in millimetres a day.
SELECT region,
    CASE
        WHEN avg_precipitation_mm = 0 THEN 'No Rain'
        WHEN avg_precipitation_mm < 5 THEN 'Light Rain'
        WHEN avg_precipitation_mm < 20 THEN 'Moderate Rain'
        ELSE 'Heavy Rain'
    END AS precip_category,
    count(*) AS days,
    round(avg(demand_mwh::DECIMAL(18, 9))::DECIMAL(30, 9))::DOUBLE AS avg_demand_mwh,
    round(avg(avg_temp_c)::DECIMAL(30, 9), 1)::DOUBLE AS avg_temp_c
FROM recent_rows
GROUP BY ALL
ORDER BY ALL
