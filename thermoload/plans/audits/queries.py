"""Operational reports on the completeness, quality and drift of landed data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thermoload.operators import profiles
from thermoload.plans import layers
from thermoload.plans.layers import TODAY
from thermoload.sources import pages
from thermoload.sources.landing import read_landed


def _read_page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_pages(
        read_landed(spark, data_dir, "demand_pages"), fields=["period"]
    )


def ingest_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each fetch's row count against the total reported by the API."""
    return pages.check_fetch_completeness(_read_page_metadata(spark, data_dir))


def demand_page_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize timed-out, rejected and malformed pages per region to identify what to refetch."""
    return pages.summarize_page_failures(_read_page_metadata(spark, data_dir))


def approx_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct station counts per market and year, with totals."""
    return profiles.station_coverage(layers.clean_weather(spark, data_dir))


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate design temperatures per market and calendar month over the full history."""
    return profiles.design_temperatures(layers.clean_weather(spark, data_dir))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw measurements by year to reveal gaps, sentinel values and unit changes."""
    return profiles.profile_source(layers.raw_weather(spark, data_dir))
