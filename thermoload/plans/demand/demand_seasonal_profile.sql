-- uses: daily_demand
SELECT region_code, month, day_of_week, count(*) AS days, avg(mwh) AS avg_demand_mwh,
    avg(mwh / overall) AS demand_index
FROM (
    SELECT *, (dayofweek(date) + 1)::INT AS day_of_week,
        avg(mwh) OVER (PARTITION BY region_code) AS overall
    FROM daily_demand
)
GROUP BY region_code, CUBE (month, day_of_week)
