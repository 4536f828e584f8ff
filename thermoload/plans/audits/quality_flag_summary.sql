-- uses: checked_weather
SELECT year(date)::INT AS year, measure,
    coalesce(nullif(upper(trim(string_split(attrs, ',')[2], ' ')), ''), 'NONE') AS quality_flag,
    count(*) AS value_count, count(*) FILTER (failed_rules != '') AS dropped_count
FROM (
    SELECT date, failed_rules,
        unnest(['temp_max', 'temp_min', 'precipitation', 'snowfall', 'snow_depth']) AS measure,
        unnest([temp_max, temp_min, precipitation, snowfall, snow_depth]) AS value,
        unnest([temp_max_attrs, temp_min_attrs, precipitation_attrs, snowfall_attrs,
            snow_depth_attrs]) AS attrs
    FROM checked_weather
)
WHERE value IS NOT NULL
GROUP BY ALL
