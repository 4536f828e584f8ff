"""Warehouse table definitions."""

from thermoload.sinks.warehouse import BRONZE, GOLD, SILVER, TableSpec

WEATHER_SOURCE = "shared_station_observations"
DEMAND_SOURCE = "demand_service"

BRONZE_WEATHER = TableSpec(
    "bronze_weather", BRONZE, "Station observations as they were shared"
)
BRONZE_DEMAND = TableSpec(
    "bronze_demand", BRONZE, "Every row of the demand service, typed"
)
SILVER_WEATHER = TableSpec(
    "silver_weather",
    SILVER,
    "Observations in ordinary units, without impossible temperatures",
)
WEATHER_QUARANTINE = TableSpec(
    "weather_quarantine",
    SILVER,
    "Observations that validation dropped, with the reasons",
)
SILVER_DEMAND = TableSpec(
    "silver_demand", SILVER, "Actual daily demand with a plausible value"
)
MONTHLY_STATIONS = TableSpec(
    "monthly_station_summary",
    GOLD,
    "Weather and completeness per station and month",
    "month_date",
)
DASHBOARD = TableSpec(
    "dashboard_recent", GOLD, "The last 30 days in metric and US units"
)
MONTHLY_DEMAND = TableSpec(
    "monthly_region_demand",
    GOLD,
    "Electricity demand per region and month",
    "month_date",
)
REGIONAL_WEATHER = TableSpec(
    "regional_daily_weather", GOLD, "Weather and degree days per market and day"
)
WEATHER_ENERGY = TableSpec(
    "weather_energy_joined",
    GOLD,
    "Each market's daily weather beside its electricity demand",
)
