-- uses: market_days
WITH lagged AS (
    SELECT later.region, (later.date - earlier.date)::INT AS lag_days, later.demand_mwh AS y,
        earlier.heating_degree_days AS h, earlier.cooling_degree_days AS c
    FROM market_days AS later
    JOIN market_days AS earlier
        ON earlier.region = later.region AND earlier.date BETWEEN later.date - 7 AND later.date
)
SELECT region, lag_days, count(*) AS pairs,
    if(min(y) < max(y) AND min(h) < max(h), corr(h, y), NULL) AS hdd_correlation,
    if(min(y) < max(y) AND min(c) < max(c), corr(c, y), NULL) AS cdd_correlation
FROM lagged
GROUP BY region, lag_days
