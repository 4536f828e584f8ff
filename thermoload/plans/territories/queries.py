"""Station and weather queries by territory, plus bounding box diagnostics and tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoload.functions.markets import MARKETS
from thermoload.models import boundaries
from thermoload.operators import regional, stations, territories
from thermoload.plans import layers
from thermoload.runtime.scratch import materialize
from thermoload.sources.landing import read_landed


def _load_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "service_areas")


def station_region_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station location to a market."""
    return territories.map_stations_to_markets(layers.raw_weather(spark, data_dir))


def unmapped_nearest_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmapped station locations near a market boundary, with the nearest market."""
    return territories.find_unmapped_near_markets(station_region_map(spark, data_dir))


def region_box_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many stations in each market's box are assigned to a higher-priority box."""
    return territories.box_overlap(station_region_map(spark, data_dir))


def station_area_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station location to a local utility's service area."""
    return territories.map_stations_to_areas(
        layers.raw_weather(spark, data_dir), _load_service_areas(spark, data_dir)
    )


def area_weather_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily weather with demand per local utility rather than per market."""
    silver_weather = layers.clean_weather(spark, data_dir)
    weather = territories.area_daily_weather(
        silver_weather, _load_service_areas(spark, data_dir)
    )
    demand = layers.clean_demand(spark, data_dir)
    return regional.join_weather_with_demand(weather, demand, many_regions=True)


def area_nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest stations within 100 km of the center of each service area box."""
    weather = layers.raw_weather(spark, data_dir)
    return territories.area_nearest_stations(
        weather, _load_service_areas(spark, data_dir)
    )


def region_boundary_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tuned and current market bounding boxes by station count and R-squared."""
    silver_weather = layers.clean_weather(spark, data_dir)
    positions = materialize(
        stations.current_positions(layers.raw_weather(spark, data_dir))
    )
    demand = materialize(
        regional.mean_daily_demand(layers.market_demand(spark, data_dir))
    )
    tuned_markets = boundaries.tune_markets(silver_weather, positions, demand)
    return boundaries.compare_markets(
        silver_weather, positions, demand, MARKETS, tuned_markets
    )
