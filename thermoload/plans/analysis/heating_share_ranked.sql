-- uses: heating_cooling_mix
SELECT region, annual_hdd, annual_cdd, pct_heating
FROM heating_cooling_mix
ORDER BY pct_heating DESC NULLS LAST, region
