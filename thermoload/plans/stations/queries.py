"""Queries on station history, outages, locations and climate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thermoload.models import breaks, climate_zones, station_mix
from thermoload.operators import infill, proximity, stations
from thermoload.plans import layers
from thermoload.plans.layers import TODAY
from thermoload.sources.landing import read_landed


def _load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.current_positions(layers.raw_weather(spark, data_dir))


def _load_monthly_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.monthly_temperatures(layers.clean_weather(spark, data_dir))


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an effective-dated history of each station's name, location and elevation."""
    return stations.station_history(layers.raw_weather(spark, data_dir))


def station_reporting_gaps(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Find reporting gaps of a week or more for each station."""
    return stations.find_reporting_gaps(layers.clean_weather(spark, data_dir), today)


def station_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly temperature anomalies relative to each station's climate normal."""
    return stations.temperature_anomalies(_load_monthly_temperatures(spark, data_dir))


def station_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the temperature trend for each station with sufficient history."""
    return stations.temperature_trends(station_temperature_anomalies(spark, data_dir))


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station IDs with nearly identical locations."""
    return proximity.group_colocated_stations(_load_positions(spark, data_dir))


def station_mix_adjusted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each market's monthly temperature for changes in the set of reporting stations."""
    return station_mix.mix_adjusted_temperatures(layers.clean_weather(spark, data_dir))


def station_break_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and correct non-climatic breakpoints in monthly station temperatures."""
    return breaks.adjust_breaks(
        _load_monthly_temperatures(spark, data_dir), _load_positions(spark, data_dir)
    )


def archive_break_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and correct non-climatic breakpoints in the long-term monthly archive."""
    archive = read_landed(spark, data_dir, "monthly_archive")
    positions = stations.current_positions(
        archive.withColumnRenamed("month_date", "date")
    )
    return breaks.adjust_breaks(stations.archive_temperatures(archive), positions)


def station_temperature_infill(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return each station's daily temperatures, imputing missing days from nearby stations."""
    return infill.fill_temperatures(layers.clean_weather(spark, data_dir), today)


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into six climate zones by their annual temperature profile."""
    profiles = climate_zones.build_temperature_profiles(
        layers.clean_weather(spark, data_dir)
    )
    return climate_zones.assign_climate_zones(profiles)
