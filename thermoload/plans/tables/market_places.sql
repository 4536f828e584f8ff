-- uses: markets
-- The market of every pair of coordinates that occurs anywhere and lies in one.
SELECT latitude, longitude, arg_min(code, precedence) AS market
FROM (
    SELECT latitude, longitude FROM weather_daily
    UNION SELECT latitude, longitude FROM weather_updates
    UNION SELECT latitude, longitude FROM weather_forecasts
)
JOIN markets ON latitude BETWEEN south AND north AND longitude BETWEEN west AND east
GROUP BY ALL
