-- uses: readings
WITH measured AS (
    SELECT station, floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, date,
        avg(t) AS value
    FROM readings
    WHERE year(date) BETWEEN 1900 AND 2024 AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
),
spans AS (
    SELECT station, cell_lat, cell_lon, min(date) AS first_date, max(date) AS last_date
    FROM measured
    GROUP BY ALL
),
baselines AS (
    SELECT spans.station, cell_lat, cell_lon, date, avg(value) AS baseline
    FROM spans JOIN measured AS other USING (cell_lat, cell_lon)
    WHERE other.station != spans.station AND date BETWEEN first_date AND last_date
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT station, cell_lat, cell_lon, date,
    coalesce(value, baseline + avg(value - baseline) OVER record) AS temp_avg_c,
    value IS NULL AS is_filled
FROM measured FULL JOIN baselines USING (station, cell_lat, cell_lon, date)
WINDOW record AS (PARTITION BY station, cell_lat, cell_lon)
QUALIFY NOT is_filled OR count(value - baseline) OVER record >= 30
