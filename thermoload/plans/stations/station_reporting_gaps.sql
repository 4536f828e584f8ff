-- uses: silver_weather
SELECT station, date + 1 AS gap_start,
    lead(date) OVER (PARTITION BY station ORDER BY date) - 1 AS gap_end,
    (gap_end - date)::INT AS missing_days
FROM (SELECT DISTINCT station, date FROM silver_weather WHERE year(date) BETWEEN 1900 AND 2024)
QUALIFY missing_days >= 7
