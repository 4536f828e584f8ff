-- uses: ingested_demand, regional_daily_weather
WITH bronze_demand AS (FROM ingested_demand),
silver_demand AS ($silver_demand)
FROM ($weather_energy_joined)
