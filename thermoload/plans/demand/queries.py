"""Daily demand time series, seasonality and peaks for all markets and local utilities."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thermoload.models import smoothing
from thermoload.operators import cleaning, demand_series
from thermoload.plans.layers import TODAY, daily_demand, typed_demand
from thermoload.sources.landing import read_landed


def demand_gap_fill(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Return one demand value per region and day, interpolating gaps of up to a week."""
    return demand_series.fill_gaps(daily_demand(spark, data_dir, today))


def demand_monthly_growth(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Compute year-over-year growth in each region's monthly demand."""
    return demand_series.monthly_growth(daily_demand(spark, data_dir, today))


def demand_seasonal_profile(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Compute each region's seasonal demand profile by month and day of week."""
    return demand_series.compute_seasonal_profile(daily_demand(spark, data_dir, today))


def load_duration(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Compute each region's annual peak, load factor and demand percentiles."""
    return demand_series.load_duration(daily_demand(spark, data_dir, today))


def coincident_peak(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Find each year's system-wide peak day and each region's contribution to it."""
    return demand_series.coincident_peaks(daily_demand(spark, data_dir, today))


def per_capita_demand(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Compute daily electricity demand per capita by region and year."""
    population = read_landed(spark, data_dir, "served_population")
    return demand_series.compute_per_capita_demand(
        daily_demand(spark, data_dir, today), population
    )


def smoothed_demand_forecast(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Forecast each region's next daily demand value from its own history."""
    return smoothing.smoothed_forecasts(daily_demand(spark, data_dir, today))


def demand_refetch_ranges(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Find the date ranges needed to backfill each market's demand without a full reload."""
    return demand_series.find_missing_ranges(
        daily_demand(spark, data_dir, today), today
    )


def published_forecast_error(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Compute the error of each region's published day-ahead forecasts as a model baseline."""
    published_forecasts = cleaning.clean_demand_forecasts(typed_demand(spark, data_dir))
    daily_forecasts = demand_series.daily_demand(published_forecasts, today)
    return demand_series.forecast_accuracy(
        daily_demand(spark, data_dir, today), daily_forecasts
    )
