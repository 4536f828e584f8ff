-- uses: readings, silver_demand, markets
WITH redrawn AS (
    SELECT * REPLACE (
        CASE code WHEN 'ISNE' THEN 5 WHEN 'NYIS' THEN 6 ELSE precedence END AS precedence,
        if(code = 'SWPP', -114, west) AS west,
        if(code = 'TVA', 31, south) AS south
    )
    FROM markets
),
places AS (WITH markets AS (FROM redrawn) FROM ($market_places)),
days AS (
    SELECT date, market AS region, count(DISTINCT station) AS station_count,
        round(avg(t)::DECIMAL(30, 9), 1)::DOUBLE AS avg_temp_c,
        min(temp_min_c) AS min_temp_c,
        max(temp_max_c) AS max_temp_c,
        round(avg(precipitation_mm)::DECIMAL(30, 9), 2)::DOUBLE AS avg_precipitation_mm,
        round(avg(greatest(15.5 - t, 0))::DECIMAL(30, 9), 1)::DOUBLE AS heating_degree_days,
        round(avg(greatest(t - 15.5, 0))::DECIMAL(30, 9), 1)::DOUBLE AS cooling_degree_days
    FROM readings JOIN places USING (latitude, longitude)
    WHERE date >= DATE '2019-12-01'
    GROUP BY ALL
    HAVING station_count >= 3
)
SELECT days.*, demand_mwh,
    round(avg_temp_c::DECIMAL(9, 1) * 1.8 + 32, 1)::DOUBLE AS avg_temp_f,
    round((demand_mwh / nullif(heating_degree_days, 0))::DECIMAL(30, 7))::DOUBLE AS demand_per_hdd,
    round((demand_mwh / nullif(cooling_degree_days, 0))::DECIMAL(30, 7))::DOUBLE AS demand_per_cdd
FROM days JOIN (SELECT date, region_code AS region, demand_mwh FROM silver_demand)
    USING (date, region)
