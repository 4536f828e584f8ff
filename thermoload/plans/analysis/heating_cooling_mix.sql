-- uses: recent_rows
WITH totals AS (
    SELECT region, avg(demand_mwh) AS avg_demand_mwh,
        sum(heating_degree_days::DECIMAL(9, 1)) AS heating,
        sum(cooling_degree_days::DECIMAL(9, 1)) AS cooling,
        nullif(heating + cooling, 0) AS together
    FROM recent_rows
    WHERE year(date) = 2023
    GROUP BY region
)
SELECT region, heating::DOUBLE AS annual_hdd, cooling::DOUBLE AS annual_cdd,
    round((100 * heating / together)::DECIMAL(30, 9), 1)::DOUBLE AS pct_heating,
    round((100 * cooling / together)::DECIMAL(30, 9), 1)::DOUBLE AS pct_cooling,
    avg_demand_mwh
FROM totals
ORDER BY pct_heating DESC NULLS LAST, region
