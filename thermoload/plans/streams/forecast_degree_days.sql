-- uses: valid_forecasts
WITH newest AS (
    FROM valid_forecasts
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station, target_date
        ORDER BY issued_at DESC, temp_max DESC, temp_min DESC,
            latitude DESC NULLS LAST, longitude DESC NULLS LAST
    )
)
SELECT energy_region, target_date, count(*) AS station_count,
    round(avg(t)::DECIMAL(30, 9), 1)::DOUBLE AS avg_temp_c,
    round(avg(greatest(18 - t, 0))::DECIMAL(30, 9), 1)::DOUBLE AS heating_degree_days,
    round(avg(greatest(t - 18, 0))::DECIMAL(30, 9), 1)::DOUBLE AS cooling_degree_days
FROM newest
WHERE market IS NOT NULL
GROUP BY ALL
