"""Time series analyses: extreme weather events, lagged correlations and as-of gas prices.

Analyses that involve demand take the output of ``regional.join_weather_with_daily_demand``, which
has one row per region and date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoload.functions.statistics import correlation
from thermoload.functions.temperature import EXTREME_HEAT, extreme_category
from thermoload.operators.cleaning import temperature_readings
from thermoload.operators.joins import as_of_join
from thermoload.operators.regional import with_fahrenheit

SPELL_KEY = ("station", "weather_category")


def find_extreme_events(
    daily: DataFrame, min_days: int = 2, baseline_days: int = 7
) -> DataFrame:
    """Find heat waves and cold snaps per region and compare their demand with the preceding days."""
    baseline_window = (
        Window.partitionBy("region").orderBy("day").rangeBetween(-baseline_days, -1)
    )
    category_window = Window.partitionBy("region", "weather_category").orderBy("day")
    extreme_days = (
        with_fahrenheit(daily)
        .withColumn("day", F.unix_date("date"))
        .withColumn("weather_category", extreme_category("avg_temp_f"))
        .withColumn("baseline_mwh", F.avg("demand_mwh").over(baseline_window))
        .filter("weather_category IS NOT NULL")
        .withColumn("event", F.col("day") - F.row_number().over(category_window))
    )
    return (
        extreme_days.groupBy("region", "weather_category", "event")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("days"),
            F.avg("demand_mwh").alias("avg_demand_mwh"),
            F.max("demand_mwh").alias("peak_demand_mwh"),
            F.min_by("baseline_mwh", "day").alias("baseline_mwh"),
        )
        .filter(F.col("days") >= min_days)
        .withColumn("demand_ratio", F.try_divide("avg_demand_mwh", "baseline_mwh"))
        .drop("event")
    )


def lagged_correlations(daily: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Correlate demand with degree days at lags of 0 to ``max_lag_days`` days."""
    lookback_window = (
        Window.partitionBy("region").orderBy("day").rangeBetween(-max_lag_days, 0)
    )
    weather = F.struct("day", "heating_degree_days", "cooling_degree_days")
    return (
        daily.withColumn("day", F.unix_date("date"))
        .withColumn("recent", F.collect_list(weather).over(lookback_window))
        .withColumn("earlier", F.explode("recent"))
        .groupBy("region", F.expr("day - earlier.day AS lag_days"))
        .agg(
            F.count("*").alias("pairs"),
            correlation("earlier.heating_degree_days", "demand_mwh").alias(
                "hdd_correlation"
            ),
            correlation("earlier.cooling_degree_days", "demand_mwh").alias(
                "cdd_correlation"
            ),
        )
    )


def with_gas_prices(
    daily: DataFrame, prices: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Add the region's latest daily mean gas price as of each date, or null if it is stale."""
    daily_prices = (
        prices.filter("usd_per_mmbtu IS NOT NULL")
        .groupBy(F.col("region_code").alias("region"), "trade_date")
        .agg(F.avg("usd_per_mmbtu").alias("usd_per_mmbtu"))
    )
    daily = daily.select(
        "region", "date", "heating_degree_days", "cooling_degree_days", "demand_mwh"
    )
    is_fresh = F.datediff("date", "trade_date") <= max_age_days
    return as_of_join(daily, daily_prices, "region", "date", "trade_date").withColumns(
        {
            name: F.when(is_fresh, F.col(name))
            for name in ("trade_date", "usd_per_mmbtu")
        }
    )


def find_extreme_runs(silver: DataFrame) -> DataFrame:
    """Find each station's maximal runs of consecutive extreme heat or cold days, of any length."""
    category = extreme_category(F.expr("(twentieths * 9 + 3200) / 100"))
    extreme_days = (
        temperature_readings(silver)
        .withColumn("weather_category", category)
        .filter("weather_category IS NOT NULL")
        .groupBy(*SPELL_KEY, F.col("date").alias("start_date"))
        .agg(F.min("twentieths").alias("coldest"), F.max("twentieths").alias("warmest"))
    )
    return unite_runs(extreme_days.withColumn("end_date", F.col("start_date")))


def unite_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping runs, such as :func:`find_extreme_runs` output across batches."""
    run_window = Window.partitionBy(*SPELL_KEY).orderBy("start_date", "end_date")
    prior_max_end = F.max("end_date").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("after_gap", F.datediff("start_date", prior_max_end) > 1)
        .withColumn("run", F.count_if("after_gap").over(run_window))
        .groupBy(*SPELL_KEY, "run")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.min("coldest").alias("coldest"),
            F.max("warmest").alias("warmest"),
        )
        .drop("run")
    )


def select_spells(runs: DataFrame, min_days: int = 3) -> DataFrame:
    """Keep the runs from :func:`find_extreme_runs` that last at least ``min_days``.

    Each result includes the run's most extreme daily mean temperature.
    """
    return runs.selectExpr(
        *SPELL_KEY,
        "start_date",
        "end_date",
        "datediff(end_date, start_date) + 1 AS days",
        f"IF(weather_category = '{EXTREME_HEAT}', warmest, coldest) / 20 AS extreme_temp_c",
    ).filter(F.col("days") >= min_days)
