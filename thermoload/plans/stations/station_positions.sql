-- Each station's latest possible coordinates, also in radians.
SELECT station, latitude, longitude, radians(latitude) AS phi, radians(longitude) AS theta
FROM weather_daily
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY 1 = row_number() OVER (
    PARTITION BY station ORDER BY date DESC, latitude DESC, longitude DESC
)
