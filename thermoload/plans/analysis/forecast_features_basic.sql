-- uses: forecast_features
SELECT * EXCLUDE (avg_temp_f, avg_precipitation_mm, temp_lag1, temp_avg_7d, is_weekend)
    RENAME (target_demand AS target)
FROM forecast_features
ORDER BY region, date, target
