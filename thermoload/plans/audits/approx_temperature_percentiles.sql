-- uses: readings, market_places
SELECT coalesce(market, 'OTHER') AS energy_region, month(date)::INT AS month,
    count(*) AS observations,
    list(temp_min_c ORDER BY temp_min_c)[(count(*) + 99) // 100] AS p01_temp_min_c,
    list(t::DOUBLE ORDER BY t)[(count(*) + 1) // 2] AS p50_temp_avg_c,
    list(temp_max_c ORDER BY temp_max_c)[(99 * count(*) + 99) // 100] AS p99_temp_max_c
FROM readings LEFT JOIN market_places USING (latitude, longitude)
GROUP BY 1, 2
