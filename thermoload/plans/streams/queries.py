"""Each query streams landed tables into scratch storage and returns the output table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from thermoload.plans.layers import TODAY
from thermoload.runtime.scratch import create_scratch_folder
from thermoload.sources.landing import stream_landed
from thermoload.streaming.demand import NewestDemand
from thermoload.streaming.markets import (
    ForecastOutlook,
    RegionalWeather,
    WeatherDemandJoin,
)
from thermoload.streaming.observations import (
    CleanUpdates,
    ExtremeSpells,
    LatestConditions,
)


def stream_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate incoming observations, and add their arrival delay."""
    job = CleanUpdates(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_landed(spark, data_dir, "weather_updates"))


def stream_regional_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the observation stream into daily weather per market."""
    job = RegionalWeather(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_landed(spark, data_dir, "weather_daily"))


def stream_weather_demand_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the weather-demand table from the observation and demand streams."""
    job = WeatherDemandJoin(spark, create_scratch_folder(spark, "stream"))
    weather = stream_landed(spark, data_dir, "weather_daily")
    return job.catch_up(weather, stream_landed(spark, data_dir, "demand_rows"))


def stream_latest_station_conditions(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return each station's latest conditions and flag stations that have stopped reporting."""
    job = LatestConditions(spark, create_scratch_folder(spark, "stream"), today)
    return job.catch_up(stream_landed(spark, data_dir, "weather_daily"))


def stream_extreme_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of extreme heat or cold lasting three or more days at each station."""
    job = ExtremeSpells(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_landed(spark, data_dir, "weather_daily"))


def stream_forecast_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's expected temperature and degree days from the latest forecasts."""
    job = ForecastOutlook(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_landed(spark, data_dir, "weather_forecasts"))
