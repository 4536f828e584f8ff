"""Demand time series for every region (market or local utility), without weather data.

All operators take the output of :func:`daily_demand`. It has one row per region and date within a
bounded period, which limits window and array sizes regardless of how often a region reported.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoload.functions.markets import market_codes
from thermoload.functions.rounding import exact_mwh
from thermoload.functions.statistics import nearest_rank_percentile
from thermoload.operators.joins import as_of_join
from thermoload.operators.quality import STUDY_START
from thermoload.runtime.tasks import (
    DEMAND_BYTES_PER_TASK,
    estimate_low_memory_task_count,
    estimate_task_count,
)

KWH_PER_MWH = 1000


def _year() -> Column:
    return F.year("date").alias("year")


def _peak(decimal_col: str) -> Column:
    """Return a struct with a decimal column's maximum ``value`` and its earliest ``date``."""
    value = F.col(decimal_col).cast("double").alias("value")
    return F.max(F.struct(value, (-F.unix_date("date")).alias("earliness"), "date"))


def daily_demand(
    silver: DataFrame, end: dt.date, start: dt.date = STUDY_START
) -> DataFrame:
    """Average the demand reports per region and date from ``start`` to ``end``.

    ``exact_mwh`` is the same mean as a decimal. It is used to resolve ties between days and is
    computed only for the operators that read it.

    The data is repartitioned by region first, so later per-region steps need no extra shuffle.
    """
    return (
        silver.filter(
            F.col("region_code").isNotNull() & F.col("date").between(start, end)
        )
        .repartition(
            estimate_low_memory_task_count(silver, DEMAND_BYTES_PER_TASK), "region_code"
        )
        .groupBy("region_code", "date")
        .agg(
            F.avg("demand_mwh").alias("demand_mwh"),
            F.avg(exact_mwh()).alias("exact_mwh"),
        )
    )


def fill_gaps(daily: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Fill gaps of up to ``max_gap_days`` by linearly interpolating demand."""
    region_window = Window.partitionBy("region_code").orderBy("date")
    intervals = daily.select(
        "region_code",
        "date",
        "demand_mwh",
        F.datediff(F.lead("date").over(region_window), "date").alias("span"),
        (F.lead("demand_mwh").over(region_window) - F.col("demand_mwh")).alias("rise"),
    )
    offsets_sql = (
        f"explode(sequence(0, IF(span - 1 <= {max_gap_days}, span - 1, 0))) AS ahead"
    )
    return intervals.selectExpr("*", offsets_sql).selectExpr(
        "region_code",
        "date_add(date, ahead) AS date",
        "IF(ahead = 0, demand_mwh, demand_mwh + rise * ahead / span) AS demand_mwh",
        "ahead > 0 AS is_filled",
    )


def monthly_growth(daily: DataFrame) -> DataFrame:
    """Compute year-over-year growth in each month's mean daily demand."""
    monthly = daily.groupBy("region_code", _year(), F.month("date").alias("month")).agg(
        F.count("*").alias("days"), F.avg("demand_mwh").alias("avg_demand_mwh")
    )
    prior_year_window = (
        Window.partitionBy("region_code", "month").orderBy("year").rangeBetween(-1, -1)
    )
    return monthly.withColumn(
        "prior_avg_demand_mwh", F.max("avg_demand_mwh").over(prior_year_window)
    ).withColumn("growth_factor", F.expr("avg_demand_mwh / prior_avg_demand_mwh"))


def compute_seasonal_profile(daily: DataFrame) -> DataFrame:
    """Compute mean demand by month, by weekday and by both, indexed to the region's overall mean.

    A null month or weekday marks a subtotal over that dimension. Weekdays are numbered from 1
    (Sunday).
    """
    region_col = "region_code"
    with_calendar = daily.withColumns(
        {"month": F.month("date"), "day_of_week": F.dayofweek("date")}
    )
    calendar_groupings = (["month", "day_of_week"], ["month"], ["day_of_week"], [])
    grouping_sets = [[region_col, *cols] for cols in calendar_groupings]
    profile = with_calendar.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.count("*").alias("days"),
        (F.sum("demand_mwh") / F.count("*")).alias("avg_demand_mwh"),
    )
    overall_mean = F.expr(
        "max(IF(month IS NULL AND day_of_week IS NULL, avg_demand_mwh, NULL))"
    )
    demand_index = F.col("avg_demand_mwh") / overall_mean.over(
        Window.partitionBy(region_col)
    )
    return profile.withColumn("demand_index", demand_index)


def load_duration(daily: DataFrame) -> DataFrame:
    """Compute each region's yearly peak, load factor and nearest-rank daily demand percentiles."""
    yearly = daily.groupBy("region_code", _year()).agg(
        F.count("*").alias("days"),
        _peak("exact_mwh").alias("peak"),
        F.avg("demand_mwh").alias("mean"),
        F.sort_array(F.collect_list("demand_mwh")).alias("curve"),
    )
    peak = F.element_at("curve", -1)
    return yearly.select(
        "region_code",
        "year",
        "days",
        peak.alias("peak_mwh"),
        F.col("peak.date").alias("peak_date"),
        (F.col("mean") / peak).alias("load_factor"),
        *(
            nearest_rank_percentile("curve", percent).alias(f"p{percent}_mwh")
            for percent in (50, 90, 99)
        ),
    )


def coincident_peaks(daily: DataFrame) -> DataFrame:
    """Find each year's system peak day, with each region's demand and coincidence factor."""
    system_peaks = (
        daily.groupBy("date")
        .agg(F.sum("exact_mwh").alias("system_mwh"))
        .groupBy(_year())
        .agg(_peak("system_mwh").alias("peak"))
        .selectExpr("year", "peak.date AS peak_date", "peak.value AS system_peak_mwh")
    )
    # The broadcast side has one row per year. Both join sides read the same columns of the daily
    # table, so Spark computes it once.
    regional_demand = daily.select(_year(), "region_code", "date", "exact_mwh")
    return (
        regional_demand.join(F.broadcast(system_peaks), "year")
        .groupBy("year", "region_code", "peak_date", "system_peak_mwh")
        .agg(
            F.expr(
                "double(max(IF(date = peak_date, exact_mwh, NULL))) AS demand_at_peak_mwh"
            ),
            F.expr("double(max(exact_mwh)) AS own_peak_mwh"),
        )
        .withColumn(
            "coincidence_factor", F.try_divide("demand_at_peak_mwh", "own_peak_mwh")
        )
    )


def compute_per_capita_demand(daily: DataFrame, population: DataFrame) -> DataFrame:
    """Compute mean daily demand per capita using the latest population estimate as of each year."""
    yearly = daily.groupBy("region_code", _year()).agg(
        F.count("*").alias("days"), F.avg("demand_mwh").alias("avg_demand_mwh")
    )
    estimates = (
        population.filter("population > 0")
        .groupBy("region_code", "estimate_year")
        .agg(F.max("population").alias("population"))
    )
    return as_of_join(
        yearly, estimates, "region_code", "year", "estimate_year"
    ).withColumn(
        "kwh_per_person_day",
        F.col("avg_demand_mwh") * KWH_PER_MWH / F.col("population"),
    )


def find_missing_ranges(
    daily: DataFrame,
    end: dt.date,
    start: dt.date = STUDY_START,
    regions: Sequence[str] = tuple(market_codes()),
    bridge_days: int = 30,
) -> DataFrame:
    """Find the date ranges to backfill so ``regions`` have every day from ``start`` to ``end``.

    A region with no data gets the full range. Rows with other region codes, including misspelled
    ones, are ignored. Gaps at most ``bridge_days`` apart are merged into one request, since an
    extra request costs more than refetching the few rows between them.
    """
    is_requested = F.col("region_code").isin(list(regions)) & F.col("date").between(
        start, end
    )
    region_codes = daily.sparkSession.tvf.explode(
        F.lit(sorted(set(regions))).cast("array<string>")
    )
    sentinel_rows = region_codes.toDF("region_code").withColumn(
        "date", F.date_sub(F.lit(start), 1)
    )
    region_window = Window.partitionBy("region_code").orderBy("date")
    gap_end = F.coalesce(F.date_sub(F.lead("date").over(region_window), 1), F.lit(end))
    return (
        sentinel_rows.union(daily.filter(is_requested).select("region_code", "date"))
        .withColumn("gap_end", gap_end)
        .filter("gap_end > date")
        .withColumn(
            "apart",
            F.datediff("date", F.lag("gap_end").over(region_window)) > bridge_days,
        )
        .withColumn("request", F.count_if("apart").over(region_window))
        .groupBy("region_code", "request")
        .agg(
            F.date_add(F.min("date"), 1).alias("start_date"),
            F.max("gap_end").alias("end_date"),
            F.sum(F.datediff("gap_end", "date")).alias("missing_days"),
        )
        .drop("request")
    )


def forecast_accuracy(daily: DataFrame, forecast: DataFrame) -> DataFrame:
    """Compute yearly error metrics between actual and forecast :func:`daily_demand` series."""
    join_keys = ["region_code", "date"]
    num_partitions = max(
        estimate_task_count(df, DEMAND_BYTES_PER_TASK) for df in (daily, forecast)
    )
    predictions = forecast.selectExpr(*join_keys, "demand_mwh AS forecast_mwh")
    return (
        daily.repartition(num_partitions, *join_keys)
        .join(predictions.repartition(num_partitions, *join_keys), join_keys)
        .withColumn("error", F.expr("forecast_mwh - demand_mwh"))
        .groupBy("region_code", _year())
        .agg(
            F.expr("count(*) AS days"),
            F.expr("avg(error) AS bias_mwh"),
            F.expr("avg(abs(error)) AS mae_mwh"),
            F.expr("sum(abs(error)) / sum(demand_mwh) AS relative_error"),
        )
    )
