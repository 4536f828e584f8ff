"""Lazily evaluated base tables shared by the queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thermoload.jobs import ingest, refresh
from thermoload.operators import cleaning, demand_series, regional
from thermoload.operators.quality import STUDY_START
from thermoload.runtime.scratch import create_scratch_folder
from thermoload.sinks.warehouse import Warehouse
from thermoload.sources.landing import landed_path, read_landed

# Default reporting date for the queries. It is fixed so that results are reproducible
# regardless of when a query runs.
TODAY = dt.date(2024, 12, 31)


def raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw weather observations from the landing folder."""
    return read_landed(spark, data_dir, "weather_daily")


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated weather observations."""
    return cleaning.clean_weather(raw_weather(spark, data_dir))


def typed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landed demand rows into typed columns."""
    return cleaning.parse_demand(read_landed(spark, data_dir, "demand_rows"))


def clean_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated demand rows for all regions."""
    return cleaning.clean_demand(typed_demand(spark, data_dir))


def market_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated demand rows for markets only."""
    return regional.filter_market_demand(clean_demand(spark, data_dir))


def daily_demand(spark: SparkSession, data_dir: str, today: dt.date) -> DataFrame:
    """Return one demand value per region and date, up to ``today``."""
    return demand_series.daily_demand(clean_demand(spark, data_dir), today)


def market_weather(
    spark: SparkSession,
    data_dir: str,
    since: dt.date = STUDY_START,
    until: dt.date | None = None,
) -> DataFrame:
    """Return daily weather per market. ``since`` and ``until`` are pushed down to the scan."""
    return regional.regional_daily_weather(
        clean_weather(spark, data_dir), since, until=until
    )


def weather_with_demand(
    spark: SparkSession,
    data_dir: str,
    since: dt.date = STUDY_START,
    until: dt.date | None = None,
) -> DataFrame:
    """Join daily market weather with demand for dates from ``since`` to ``until``."""
    weather = market_weather(spark, data_dir, since, until)
    return regional.join_weather_with_demand(weather, market_demand(spark, data_dir))


def market_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weather with daily demand, returning one row per market and date."""
    return regional.join_weather_with_daily_demand(
        market_weather(spark, data_dir), market_demand(spark, data_dir)
    )


def create_scratch_warehouse(
    spark: SparkSession, registered: bool = False
) -> Warehouse:
    """Create an empty scratch warehouse, with its own catalog namespaces if ``registered``."""
    root = create_scratch_folder(spark, "warehouse")
    return Warehouse(
        spark, root, namespace=root.rsplit("/", 1)[1] if registered else None
    )


def build_scratch_warehouse(
    spark: SparkSession, data_dir: str, today: dt.date, registered: bool = False
) -> Warehouse:
    """Create a scratch warehouse, ingest bronze demand and build the other eight tables."""
    warehouse = create_scratch_warehouse(spark, registered)
    ingest.ingest_demand_rows(warehouse, landed_path(data_dir, "demand_rows"))
    refresh.refresh_weather_energy(
        warehouse, landed_path(data_dir, "weather_daily"), today
    )
    return warehouse
