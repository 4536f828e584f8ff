-- uses: recent_rows
SELECT date, region, avg_temp_c, avg_temp_f, heating_degree_days, cooling_degree_days,
    avg_precipitation_mm, demand_mwh AS target_demand,
    lag(demand_mwh) OVER series AS demand_lag1, lag(avg_temp_c) OVER series AS temp_lag1,
    avg(demand_mwh) OVER week AS demand_avg_7d, avg(avg_temp_c) OVER week AS temp_avg_7d,
    (dayofweek(date) + 1)::INT AS day_of_week, month(date)::INT AS month,
    (isodow(date) >= 6)::INT AS is_weekend
FROM recent_rows
WINDOW series AS (PARTITION BY region ORDER BY place),
    week AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
ORDER BY region, place
