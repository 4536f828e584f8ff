-- uses: monthly_station_summary
SELECT station, year, month, avg_temp_c,
    round((avg(avg_temp_c) OVER season)::DECIMAL(30, 9), 2)::DOUBLE AS normal_temp_c,
    round((avg_temp_c - avg(avg_temp_c) OVER season)::DECIMAL(30, 9), 2)::DOUBLE AS anomaly_c,
    count(*) OVER season AS normal_years
FROM monthly_station_summary
WHERE avg_temp_c IS NOT NULL AND days_with_temp_max >= 20 AND days_with_temp_min >= 20
WINDOW season AS (PARTITION BY station, month)
QUALIFY normal_years >= 3
