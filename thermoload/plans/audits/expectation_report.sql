-- uses: checked_weather, bronze_demand
WITH actual AS (FROM bronze_demand WHERE data_type = 'D'),
counts(dataset, rule_name, on_violation, checked_rows, failed_rows) AS (
    SELECT 'weather', rule, 'drop', count(station), count(*) FILTER (contains(failed_rules, rule))
    FROM unnest(['valid_temp_max_range', 'valid_temp_min_range', 'temp_max_gte_min']) AS rules(rule)
    LEFT JOIN checked_weather ON true
    GROUP BY rule
    UNION ALL
    SELECT 'weather', 'valid_date', 'warn', count(*),
        count(*) FILTER (year(date) NOT BETWEEN 2020 AND 2024)
    FROM weather_daily
    UNION ALL
    SELECT 'weather', 'valid_date_history', 'warn', count(*),
        count(*) FILTER (year(date) NOT BETWEEN 1900 AND 2024)
    FROM weather_daily
    UNION ALL
    SELECT 'demand', 'valid_demand', 'drop', count(*),
        count(*) FILTER (demand_mwh IS NULL OR demand_mwh <= 0 OR demand_mwh >= 1000000)
    FROM actual
    UNION ALL
    SELECT 'demand', 'valid_date', 'warn', count(*),
        count(*) FILTER (date IS NULL OR year(date) NOT BETWEEN 2000 AND 2024)
    FROM actual
)
FROM counts
