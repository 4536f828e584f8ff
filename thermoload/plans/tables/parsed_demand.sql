-- Landed demand rows with their period as a date and their value as a number.
SELECT *,
    CASE
        WHEN period LIKE '0000%' THEN NULL
        WHEN period SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(period, '%Y-%m-%d')
        WHEN period SIMILAR TO '\d{8}' THEN try_strptime(period, '%Y%m%d')
        WHEN strftime(try(strptime(period, '%Y%j')), '%Y%j') = period
            THEN try(strptime(period, '%Y%j'))
    END::DATE AS date,
    CASE
        WHEN trim(value, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
            AND isfinite(try_cast(value AS DOUBLE))
        THEN try_cast(value AS DOUBLE)
    END AS demand_mwh
FROM demand_rows
