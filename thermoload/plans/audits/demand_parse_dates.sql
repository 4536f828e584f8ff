-- uses: parsed_demand
SELECT
    CASE
        WHEN period IS NULL THEN 'missing'
        WHEN period LIKE '0000%' THEN 'unknown'
        WHEN period SIMILAR TO '\d{4}-\d\d-\d\d' THEN 'yyyy-MM-dd'
        WHEN period SIMILAR TO '\d{8}' THEN 'yyyyMMdd'
        WHEN period SIMILAR TO '\d{7}' THEN 'yyyyDDD'
        ELSE 'unknown'
    END AS layout,
    count(*) AS row_count, count(date) AS parsed_count,
    min(date) AS earliest_date, max(date) AS latest_date
FROM parsed_demand
GROUP BY ALL
