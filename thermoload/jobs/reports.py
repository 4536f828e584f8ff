"""Publish the standard reports from the stored analytical table."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.operators import analysis
from thermoload.runtime.concurrency import run_together
from thermoload.sinks.tables import StoredTable
from thermoload.sources import schemas

STANDARD_REPORTS = {
    "temp_demand_corr": analysis.demand_correlations,
    "peak_demand_days": analysis.peak_days,
    "seasonal_demand": analysis.quarterly_demand,
    "heating_cooling_mix": analysis.heating_cooling_mix,
    "weather_sensitivity": analysis.weather_sensitivity,
    "extreme_weather_impact": analysis.extreme_weather_impact,
    "precipitation_impact": analysis.precipitation_impact,
    "year_over_year": analysis.yearly_comparison,
    "forecast_features": analysis.forecast_features,
    "regional_efficiency": analysis.demand_per_degree_day,
}


def read_analytical_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the joined weather and demand table, excluding its audit column."""
    error_hint = (
        "The analytical table must be built first, by the refresh-weather-energy job."
    )
    return StoredTable(spark, path).read_declared(
        schemas.WEATHER_ENERGY_SCHEMA, error_hint
    )


def publish_reports(spark: SparkSession, table_path: str, target: str) -> None:
    """Overwrite each of the ``STANDARD_REPORTS`` at ``target/<name>``."""
    joined_df = read_analytical_table(spark, table_path)

    def publish(name: str) -> None:
        StoredTable(spark, f"{target}/{name}").replace(
            STANDARD_REPORTS[name](joined_df)
        )

    run_together(spark, *(partial(publish, name) for name in STANDARD_REPORTS))


def describe_reports(spark: SparkSession, target: str) -> DataFrame:
    """Return the row count and distinct region count of each published report."""
    summary_dfs = (
        StoredTable(spark, f"{target}/{name}")
        .read()
        .agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("region").alias("region_count"),
        )
        for name in STANDARD_REPORTS
    )
    return reduce(DataFrame.unionByName, summary_dfs)
