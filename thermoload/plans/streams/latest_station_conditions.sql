-- uses: silver_weather
SELECT station, date, temp_max_c, temp_min_c, precipitation_mm, data_quality_score,
    DATE '2024-12-31' - date > 30 AS is_silent
FROM silver_weather
WHERE date <= DATE '2024-12-31'
QUALIFY 1 = row_number() OVER (
    PARTITION BY station
    ORDER BY date DESC, temp_max_c DESC NULLS LAST, temp_min_c DESC NULLS LAST,
        precipitation_mm DESC NULLS LAST
)
