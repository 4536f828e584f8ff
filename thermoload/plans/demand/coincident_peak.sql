-- uses: daily_demand
WITH peaks AS (
    SELECT year, date AS peak_date, sum(mwh) AS system_peak_mwh
    FROM daily_demand
    GROUP BY year, date
    QUALIFY 1 = row_number() OVER (PARTITION BY year ORDER BY round(sum(mwh), 6) DESC, date)
)
SELECT year, region_code, peak_date, system_peak_mwh,
    max(mwh) FILTER (date = peak_date) AS demand_at_peak_mwh, max(mwh) AS own_peak_mwh,
    demand_at_peak_mwh / own_peak_mwh AS coincidence_factor
FROM daily_demand JOIN peaks USING (year)
GROUP BY year, region_code, peak_date, system_peak_mwh
