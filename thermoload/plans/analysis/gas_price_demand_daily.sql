-- uses: market_days
WITH quotes AS (
    SELECT region_code, trade_date, avg(usd_per_mmbtu) AS price
    FROM gas_prices
    WHERE usd_per_mmbtu IS NOT NULL
    GROUP BY ALL
)
SELECT region, date, heating_degree_days, cooling_degree_days, demand_mwh,
    max(trade_date) AS trade_date, arg_max(price, trade_date) AS usd_per_mmbtu
FROM market_days
LEFT JOIN quotes ON region_code = region AND trade_date BETWEEN date - 7 AND date
GROUP BY ALL
