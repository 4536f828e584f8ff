-- uses: silver_weather
-- Silver rows that have both temperatures, with their exact mean t.
SELECT *, (temp_max_c::DECIMAL(9, 1) + temp_min_c::DECIMAL(9, 1)) * 0.5 AS t
FROM silver_weather
WHERE t IS NOT NULL
