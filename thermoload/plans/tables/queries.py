"""Warehouse tables as queries. Nothing is materialized, so Spark can optimize across layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thermoload.operators import cleaning
from thermoload.operators.quality import STUDY_START
from thermoload.plans import layers
from thermoload.plans.layers import TODAY


def bronze_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and value of every landed demand row; malformed values become null."""
    return layers.typed_demand(spark, data_dir)


def demand_request_filter(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Filter bronze rows to match the standard request: actual market demand up to ``today``."""
    return cleaning.select_requested_demand(layers.typed_demand(spark, data_dir), today)


def silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize observation units, score completeness and filter out invalid temperatures."""
    return layers.clean_weather(spark, data_dir)


def silver_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual demand rows with values in the plausible daily range."""
    return layers.clean_demand(spark, data_dir)


def regional_daily_weather(
    spark: SparkSession,
    data_dir: str,
    since: dt.date = STUDY_START,
    until: dt.date | None = None,
) -> DataFrame:
    """Return daily weather per market, with heating and cooling degree days."""
    return layers.market_weather(spark, data_dir, since, until)


def weather_energy_joined(
    spark: SparkSession,
    data_dir: str,
    since: dt.date = STUDY_START,
    until: dt.date | None = None,
) -> DataFrame:
    """Join each market's daily weather with its electricity demand."""
    return layers.weather_with_demand(spark, data_dir, since, until)
