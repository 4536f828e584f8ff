"""Standard analyses of the joined table of market weather and demand.

The table can contain several rows per region and date because of duplicate or revised demand
reports. These rows are not deduplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thermoload.functions.dates import weekend_flag
from thermoload.functions.rounding import exact_mwh, from_tenths, to_tenths, round_mwh
from thermoload.functions.statistics import correlation
from thermoload.functions.temperature import extreme_category
from thermoload.operators.quality import STUDY_START
from thermoload.operators.windows import TIE_BREAKERS, with_previous_rows

ANALYSIS_START = dt.date(2023, 1, 1)
SEASONS_START = dt.date(2022, 1, 1)

# Temperature category thresholds for peak days, in degrees Fahrenheit.
FREEZING_F = 32
COLD_F = 50
HOT_F = 75
SCORCHING_F = 90
# Precipitation category thresholds, in millimetres per day.
LIGHT_RAIN_MM, MODERATE_RAIN_MM = 5, 20

TRAILING_ROWS = 7


def _filter_since(joined: DataFrame, start: dt.date) -> DataFrame:
    return joined.filter(F.col("date") >= start)


def _mean_whole_mwh() -> Column:
    return round_mwh(F.avg(exact_mwh()))


def _total(degree_days_col: str) -> Column:
    return F.sum(to_tenths(degree_days_col)) / 10


def _top_demand_days(joined: DataFrame, count: int) -> DataFrame:
    return joined.orderBy(F.desc("demand_mwh"), "region", "date").limit(count)


def demand_correlations(
    joined: DataFrame, start: dt.date = ANALYSIS_START
) -> DataFrame:
    """Correlate demand with temperature and with heating and cooling degree days per region."""
    return (
        _filter_since(joined, start)
        .groupBy("region")
        .agg(
            correlation("avg_temp_c", "demand_mwh").alias("temp_demand_correlation"),
            correlation("heating_degree_days", "demand_mwh").alias(
                "hdd_demand_correlation"
            ),
            correlation("cooling_degree_days", "demand_mwh").alias(
                "cdd_demand_correlation"
            ),
            F.count("*").alias("days_analyzed"),
        )
        .orderBy("region")
    )


def rank_regions_by_correlation(
    joined: DataFrame, start: dt.date = ANALYSIS_START
) -> DataFrame:
    """Rank regions by descending temperature-demand correlation and include their mean demand."""
    return (
        _filter_since(joined, start)
        .groupBy("region")
        .agg(
            correlation("avg_temp_c", "demand_mwh").alias("correlation"),
            F.avg("demand_mwh").alias("avg_demand"),
        )
        .orderBy(F.desc_nulls_last("correlation"), "region")
    )


def peak_days(
    joined: DataFrame, start: dt.date = ANALYSIS_START, count: int = 50
) -> DataFrame:
    """Return the top ``count`` rows by demand, labeled with one of five temperature categories."""
    temp_f = F.col("avg_temp_f")
    category = (
        extreme_category(temp_f, FREEZING_F, SCORCHING_F)
        .when(temp_f < COLD_F, "Cold")
        .when(temp_f > HOT_F, "Hot")
        .otherwise("Moderate")
    )
    return _top_demand_days(_filter_since(joined, start), count).select(
        "region",
        "date",
        "avg_temp_f",
        "demand_mwh",
        "heating_degree_days",
        "cooling_degree_days",
        category.alias("temp_category"),
    )


def get_peak_demand_days(joined: DataFrame, count: int = 20) -> DataFrame:
    """Return the all-time top ``count`` rows by demand, labeled as extreme or moderate weather."""
    condition = extreme_category("avg_temp_f", FREEZING_F, SCORCHING_F).otherwise(
        "Moderate"
    )
    return _top_demand_days(joined, count).select(
        "region", "date", "avg_temp_f", "demand_mwh", condition.alias("condition")
    )


def quarterly_demand(joined: DataFrame, start: dt.date = SEASONS_START) -> DataFrame:
    """Aggregate demand, temperature and degree days by region and calendar quarter."""
    return (
        _filter_since(joined, start)
        .groupBy(
            "region", F.year("date").alias("year"), F.quarter("date").alias("quarter")
        )
        .agg(
            (F.avg(to_tenths("avg_temp_f")) / 10).alias("avg_temp_f"),
            F.avg("demand_mwh").alias("avg_demand_mwh"),
            F.min("demand_mwh").alias("min_demand_mwh"),
            F.max("demand_mwh").alias("max_demand_mwh"),
            _total("heating_degree_days").alias("total_hdd"),
            _total("cooling_degree_days").alias("total_cdd"),
        )
        .orderBy("region", "year", "quarter")
    )


def heating_cooling_mix(
    joined: DataFrame, year: int = ANALYSIS_START.year
) -> DataFrame:
    """Compute annual heating and cooling degree-day shares per region, highest heating first."""
    hdd_tenths = F.sum(to_tenths("heating_degree_days"))
    cdd_tenths = F.sum(to_tenths("cooling_degree_days"))
    return (
        joined.filter(F.col("date").between(dt.date(year, 1, 1), dt.date(year, 12, 31)))
        .groupBy("region")
        .agg(
            (hdd_tenths / 10).alias("annual_hdd"),
            (cdd_tenths / 10).alias("annual_cdd"),
            from_tenths(F.try_divide(hdd_tenths * 1000, hdd_tenths + cdd_tenths)).alias(
                "pct_heating"
            ),
            from_tenths(F.try_divide(cdd_tenths * 1000, hdd_tenths + cdd_tenths)).alias(
                "pct_cooling"
            ),
            F.avg("demand_mwh").alias("avg_demand_mwh"),
        )
        .orderBy(F.desc_nulls_last("pct_heating"), "region")
    )


def weather_sensitivity(
    joined: DataFrame,
    start: dt.date = ANALYSIS_START,
    min_change_c: float = 1,
    max_change_c: float = 10,
) -> DataFrame:
    """Compute the mean demand change per degree of temperature change between consecutive rows.

    Very small temperature changes amplify noise and very large ones are suspect, so both are
    excluded. Rows are ordered by date, then demand. Rows on the same date have the same temperature,
    so only the change from one date's maximum demand to the next date's minimum can contribute.
    """
    daily = (
        _filter_since(joined, start)
        .groupBy("region", "date")
        .agg(
            F.max("avg_temp_c").cast("decimal(4,1)").alias("temp_c"),
            exact_mwh(F.min("demand_mwh")).alias("lowest"),
            exact_mwh(F.max("demand_mwh")).alias("highest"),
        )
    )
    region_window = Window.partitionBy("region").orderBy("date")
    deltas = daily.select(
        "region",
        (F.col("temp_c") - F.lag("temp_c").over(region_window)).alias("warming"),
        (F.col("lowest") - F.lag("highest").over(region_window)).alias("growth"),
    )
    change_per_degree = round_mwh(F.avg(F.try_divide("growth", "warming")))
    return (
        deltas.filter(F.abs("warming").between(min_change_c, max_change_c))
        .groupBy("region")
        .agg(
            change_per_degree.alias("avg_demand_change_per_degree_c"),
            F.count("*").alias("days_analyzed"),
        )
        .orderBy("region")
    )


def extreme_weather_impact(
    joined: DataFrame, start: dt.date = ANALYSIS_START
) -> DataFrame:
    """Aggregate each region's demand on extremely cold, extremely hot and normal days.

    ``demand_vs_regional_avg`` compares each category with the unweighted mean of the region's
    category means, so the far more frequent normal days do not dominate the baseline.
    """
    category = extreme_category("avg_temp_f").otherwise("Normal")
    category_stats = (
        _filter_since(joined, start)
        .groupBy("region", category.alias("weather_category"))
        .agg(
            F.count("*").alias("days"),
            F.avg(exact_mwh()).alias("mean"),
            F.round(F.max("demand_mwh")).alias("max_demand_mwh"),
        )
    )
    category_mean = F.col("mean")
    deviation = category_mean - F.avg(category_mean).over(Window.partitionBy("region"))
    return category_stats.select(
        "region",
        "weather_category",
        "days",
        round_mwh(category_mean).alias("avg_demand_mwh"),
        "max_demand_mwh",
        round_mwh(deviation).alias("demand_vs_regional_avg"),
    ).orderBy("region", "weather_category")


def precipitation_impact(
    joined: DataFrame, start: dt.date = ANALYSIS_START
) -> DataFrame:
    """Aggregate demand and temperature by region and precipitation category.

    "Heavy Rain" is the fallback category, so it also includes days with null precipitation.
    """
    precipitation_mm = F.col("avg_precipitation_mm")
    category = (
        F.when(precipitation_mm == 0, "No Rain")
        .when(precipitation_mm < LIGHT_RAIN_MM, "Light Rain")
        .when(precipitation_mm < MODERATE_RAIN_MM, "Moderate Rain")
        .otherwise("Heavy Rain")
    )
    return (
        _filter_since(joined, start)
        .groupBy("region", category.alias("precip_category"))
        .agg(
            F.count("*").alias("days"),
            _mean_whole_mwh().alias("avg_demand_mwh"),
            from_tenths(F.avg(to_tenths("avg_temp_c"))).alias("avg_temp_c"),
        )
        .orderBy("region", "precip_category")
    )


def yearly_comparison(joined: DataFrame, start: dt.date = STUDY_START) -> DataFrame:
    """Aggregate temperature, demand and degree days by region and year, including partial years."""
    return (
        _filter_since(joined, start)
        .groupBy("region", F.year("date").alias("year"))
        .agg(
            from_tenths(F.avg(to_tenths("avg_temp_c"))).alias("avg_temp_c"),
            _mean_whole_mwh().alias("avg_demand_mwh"),
            F.round(_total("heating_degree_days")).alias("total_hdd"),
            F.round(_total("cooling_degree_days")).alias("total_cdd"),
        )
        .orderBy("region", "year")
    )


def demand_per_degree_day(
    joined: DataFrame, start: dt.date = ANALYSIS_START
) -> DataFrame:
    """Compute mean demand per heating and cooling degree day by region; lower is more efficient."""
    return (
        _filter_since(joined, start)
        .filter(F.coalesce("demand_per_hdd", "demand_per_cdd").isNotNull())
        .groupBy("region")
        .agg(
            F.round(F.avg("demand_per_hdd")).alias("avg_demand_per_hdd"),
            F.round(F.avg("demand_per_cdd")).alias("avg_demand_per_cdd"),
            _mean_whole_mwh().alias("avg_total_demand"),
            F.count("*").alias("days_analyzed"),
        )
        .orderBy("region")
    )


def _lag_features(series: WindowSpec) -> dict[str, Column]:
    trailing_window = series.rowsBetween(-TRAILING_ROWS, -1)
    return {
        "previous_date": F.lag("date").over(series),
        "demand_lag1": F.lag("target_demand").over(series),
        "temp_lag1": F.lag("avg_temp_c").over(series),
        "demand_avg_7d": F.avg("target_demand").over(trailing_window),
        "temp_avg_7d": F.avg(to_tenths("avg_temp_c")).over(trailing_window) / 10,
    }


def _build_features(joined: DataFrame, start: dt.date) -> DataFrame:
    features = _filter_since(joined, start).selectExpr(
        "date",
        "region",
        "avg_temp_c",
        "avg_temp_f",
        "heating_degree_days",
        "cooling_degree_days",
        "avg_precipitation_mm",
        "demand_mwh AS target_demand",
    )
    features = with_previous_rows(
        features, "region", "date", "target_demand", TRAILING_ROWS, _lag_features
    )
    return features.withColumns(
        {
            "day_of_week": F.dayofweek("date"),
            "month": F.month("date"),
            "is_weekend": weekend_flag("date"),
        }
    )


def forecast_features(joined: DataFrame, start: dt.date = ANALYSIS_START) -> DataFrame:
    """Build weather, lag and calendar features for each row on or after ``start``.

    Lag features use the region's preceding rows, ordered by date then demand, regardless of date
    gaps. They exclude the current row. Weekdays are numbered from 1 (Sunday).
    """
    sorted_features = _build_features(joined, start).orderBy(
        "region", "date", "target_demand", *TIE_BREAKERS
    )
    return sorted_features.drop("previous_date", *TIE_BREAKERS)


def basic_forecast_features(
    joined: DataFrame, start: dt.date = ANALYSIS_START
) -> DataFrame:
    """Select the core columns of :func:`forecast_features` for a baseline model."""
    return forecast_features(joined, start).selectExpr(
        "date",
        "region",
        "avg_temp_c",
        "heating_degree_days",
        "cooling_degree_days",
        "target_demand AS target",
        "demand_lag1",
        "demand_avg_7d",
        "day_of_week",
        "month",
    )


def forecast_examples(joined: DataFrame, start: dt.date = ANALYSIS_START) -> DataFrame:
    """Return the :func:`forecast_features` rows whose lag features use only earlier dates.

    Only the first row per region and date can qualify. Later rows have same-day demand in their
    lag features, which would cause target leakage.
    """
    examples = _build_features(joined, start).filter("previous_date < date")
    return examples.drop("previous_date", *TIE_BREAKERS)
