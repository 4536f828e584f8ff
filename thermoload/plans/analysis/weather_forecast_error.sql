-- uses: valid_forecasts, readings
SELECT energy_region, (target_date - make_timestamp(epoch_us(issued_at))::DATE)::INT AS lead_days,
    count(*) AS forecasts, avg(t - observed) AS bias_c, avg(abs(t - observed)) AS mae_c,
    sqrt(avg((t - observed) ** 2)) AS rmse_c
FROM valid_forecasts
JOIN (SELECT station, date AS target_date, avg(t) AS observed FROM readings GROUP BY ALL)
    USING (station, target_date)
GROUP BY ALL
