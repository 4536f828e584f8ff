-- uses: station_temperature_anomalies
SELECT station, count(*) AS months, min(year) AS first_year, max(year) AS last_year,
    10 * regr_slope(anomaly_c, year + (month - 1) / 12) AS trend_c_per_decade
FROM station_temperature_anomalies
GROUP BY station
HAVING count(*) >= 36
