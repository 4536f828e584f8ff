-- uses: daily_demand
SELECT years.*, estimate_year, population, avg_demand_mwh * 1000 / population AS kwh_per_person_day
FROM (
    SELECT region_code, year, count(*) AS days, avg(mwh) AS avg_demand_mwh
    FROM daily_demand
    GROUP BY ALL
) AS years
LEFT JOIN served_population AS served
    ON served.region_code = years.region_code AND estimate_year <= year AND population > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY years.region_code, year ORDER BY estimate_year DESC, population DESC
)
