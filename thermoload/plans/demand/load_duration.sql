-- uses: daily_demand
SELECT region_code, year, count(*) AS days, max(mwh) AS peak_mwh,
    first(date ORDER BY mwh DESC, date) AS peak_date, avg(mwh) / max(mwh) AS load_factor,
    list(mwh ORDER BY mwh)[(50 * count(*) + 99) // 100] AS p50_mwh,
    list(mwh ORDER BY mwh)[(90 * count(*) + 99) // 100] AS p90_mwh,
    list(mwh ORDER BY mwh)[(99 * count(*) + 99) // 100] AS p99_mwh
FROM daily_demand
GROUP BY region_code, year
