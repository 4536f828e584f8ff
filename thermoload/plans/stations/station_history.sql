WITH described AS (
    SELECT station, date, name, latitude, longitude, elevation
    FROM weather_daily
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station, date
        ORDER BY latitude DESC NULLS LAST, longitude DESC NULLS LAST,
            elevation DESC NULLS LAST, name DESC NULLS LAST
    )
),
changed AS (
    FROM described
    QUALIFY (name, latitude, longitude, elevation) IS DISTINCT FROM
        lag((name, latitude, longitude, elevation)) OVER (PARTITION BY station ORDER BY date)
)
SELECT station, (row_number() OVER timeline)::INT AS version, date AS valid_from,
    lead(date) OVER timeline AS valid_to, name, latitude, longitude, elevation
FROM changed
WINDOW timeline AS (PARTITION BY station ORDER BY date)
