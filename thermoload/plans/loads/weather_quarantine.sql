-- uses: checked_weather
SELECT station, date, latitude, longitude, temp_max, temp_min, temp_max_attrs, temp_min_attrs,
    failed_rules
FROM checked_weather
WHERE failed_rules != ''
