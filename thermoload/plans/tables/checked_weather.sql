-- Raw rows with the temperature rules that they break. The limits are in tenths of a degree.
SELECT *, concat_ws(',',
    if(temp_max NOT BETWEEN -800 AND 600, 'valid_temp_max_range', NULL),
    if(temp_min NOT BETWEEN -900 AND 500, 'valid_temp_min_range', NULL),
    if(temp_max < temp_min, 'temp_max_gte_min', NULL)) AS failed_rules
FROM weather_daily
