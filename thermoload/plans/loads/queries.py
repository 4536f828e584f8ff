"""Each query runs a batch job against scratch storage and returns or summarizes its output."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thermoload.functions.markets import Market
from thermoload.jobs import catalog, reports
from thermoload.operators.cleaning import without_audit_columns
from thermoload.plans import layers
from thermoload.plans.layers import TODAY, create_scratch_warehouse
from thermoload.runtime.scratch import create_scratch_folder
from thermoload.sinks.warehouse import SILVER
from thermoload.sources.landing import landed_path
from thermoload.sources.schemas import WEATHER_COLUMNS


def analysis_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather-demand table, then publish and summarize its ten standard reports."""
    warehouse = create_scratch_warehouse(spark)
    table = warehouse.replace(
        catalog.WEATHER_ENERGY, layers.weather_with_demand(spark, data_dir)
    )
    reports_dir = f"{warehouse.root}/reports"
    reports.publish_reports(spark, table.path, reports_dir)
    return reports.describe_reports(spark, reports_dir)
