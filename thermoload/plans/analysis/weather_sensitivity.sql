-- uses: recent_rows
WITH steps AS (
    SELECT later.region, later.demand_mwh - earlier.demand_mwh AS growth,
        (later.avg_temp_c - earlier.avg_temp_c)::DECIMAL(9, 1) AS warming
    FROM recent_rows AS later
    JOIN recent_rows AS earlier ON earlier.region = later.region AND earlier.place = later.place - 1
)
SELECT region,
    round(avg(growth / warming)::DECIMAL(30, 9))::DOUBLE AS avg_demand_change_per_degree_c,
    count(*) AS days_analyzed
FROM steps
WHERE abs(warming) BETWEEN 1 AND 10
GROUP BY ALL
ORDER BY ALL
