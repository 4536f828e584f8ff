-- uses: readings
WITH extremes AS (
    SELECT station, date, t, t > 35 AS is_hot,
        date - (dense_rank() OVER (PARTITION BY station, t > 35 ORDER BY date))::INT AS run
    FROM readings
    WHERE t * 1.8 + 32 NOT BETWEEN 20 AND 95
)
SELECT station, if(is_hot, 'Extreme Heat', 'Extreme Cold') AS weather_category,
    min(date) AS start_date, max(date) AS end_date, count(DISTINCT date)::INT AS days,
    if(is_hot, max(t), min(t))::DOUBLE AS extreme_temp_c
FROM extremes
GROUP BY station, is_hot, run
HAVING count(DISTINCT date) >= 3
