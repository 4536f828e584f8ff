-- uses: updated_silver_weather, demand_upsert, market_places
WITH silver_weather AS (FROM updated_silver_weather),
readings AS ($readings),
region_readings AS ($region_readings),
regional_daily_weather AS ($regional_daily_weather),
bronze_demand AS (SELECT *, NULL AS data_type_name FROM demand_upsert),
silver_demand AS ($silver_demand)
FROM ($weather_energy_joined)
