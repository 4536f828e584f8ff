-- uses: recent_rows
WITH reports(report_name, regions) AS (
    SELECT 'temp_demand_corr', list(region) FROM ($temp_demand_corr)
    UNION ALL SELECT 'peak_demand_days', list(region) FROM ($peak_demand_days)
    UNION ALL SELECT 'seasonal_demand', list(region) FROM ($seasonal_demand)
    UNION ALL SELECT 'heating_cooling_mix', list(region) FROM ($heating_cooling_mix)
    UNION ALL SELECT 'weather_sensitivity', list(region) FROM ($weather_sensitivity)
    UNION ALL SELECT 'extreme_weather_impact', list(region) FROM ($extreme_weather_impact)
    UNION ALL SELECT 'precipitation_impact', list(region) FROM ($precipitation_impact)
    UNION ALL SELECT 'year_over_year', list(region) FROM ($year_over_year)
    UNION ALL SELECT 'forecast_features', list(region) FROM ($forecast_features)
    UNION ALL SELECT 'regional_efficiency', list(region) FROM ($regional_efficiency)
)
SELECT report_name, coalesce(len(regions), 0) AS row_count,
    coalesce(len(list_distinct(regions)), 0) AS region_count
FROM reports
