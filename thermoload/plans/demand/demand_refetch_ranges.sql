-- uses: daily_demand, markets
WITH calendar AS (
    SELECT code AS region_code,
        unnest(range(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS date
    FROM markets
),
missing AS (
    SELECT *, date - lag(date) OVER (PARTITION BY region_code ORDER BY date) - 1 AS days_between
    FROM calendar ANTI JOIN daily_demand USING (region_code, date)
)
SELECT region_code, min(date) AS start_date, max(date) AS end_date, count(*) AS missing_days
FROM (
    SELECT *, count(*) FILTER (days_between > 30) OVER (PARTITION BY region_code ORDER BY date)
        AS request
    FROM missing
)
GROUP BY region_code, request
