"""Degree-day regression model of demand and the analyses built on it.

    demand = base_mwh + mwh_per_hdd * heating + mwh_per_cdd * cooling + weekend_mwh * weekend

Least squares with three features has a closed-form solution in their covariances, so any number of
models can be fitted at once with built-in aggregates. The input comes from
``regional.join_weather_with_daily_demand`` and has one row per region and date, so the size of each
model's window partition is bounded by the date range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoload.functions.dates import weekend_flag
from thermoload.functions.temperature import BASE_TEMP_C

MIN_DAYS = 30
COEFFICIENTS = ("base_mwh", "mwh_per_hdd", "mwh_per_cdd", "weekend_mwh")
WEEKDAY_MWH = (
    "base_mwh + mwh_per_hdd * heating_degree_days + mwh_per_cdd * cooling_degree_days"
)
CANDIDATE_BASES_C = tuple(range(10, 25))
WARMING_SHIFTS_C = (0, 1, 2, 3)

# Single-letter aliases for the features and the target, used in mean and covariance column names.
FEATURES = {"h": "heating_degree_days", "c": "cooling_degree_days", "w": "weekend"}
VARIABLES = {**FEATURES, "y": "demand_mwh"}
# Features whose correlation matrix has a smaller determinant are collinear up to rounding error.
MIN_DETERMINANT = 1e-12


def _moment_aggregates(fitted_on: str = "true") -> dict[str, Column]:
    masked = {
        alias: f"IF({fitted_on}, {name}, NULL)" for alias, name in VARIABLES.items()
    }
    moments = {
        "days": f"count_if({fitted_on})",
        **{f"mean_{a}": f"avg({masked[a]})" for a in masked},
        **{
            a + b: f"covar_pop({masked[a]}, {masked[b]})"
            for a, b in combinations_with_replacement(masked, 2)
        },
    }
    return {name: F.expr(moment) for name, moment in moments.items()}


def _with_coefficients(moments: DataFrame, min_days: int) -> DataFrame:
    """Add the coefficients using Cramer's rule. They are valid only where ``has_model`` is true."""
    cofactors = moments.selectExpr(
        "*",
        "cc * ww - cw * cw AS co_hh",
        "hw * cw - hc * ww AS co_hc",
        "hc * cw - hw * cc AS co_hw",
        "hh * ww - hw * hw AS co_cc",
        "hc * hw - hh * cw AS co_cw",
        "hh * cc - hc * hc AS co_ww",
    ).withColumn("determinant", F.expr("hh * co_hh + hc * co_hc + hw * co_hw"))
    slopes = cofactors.selectExpr(
        "*",
        f"days >= {min_days} AND determinant > {MIN_DETERMINANT} * hh * cc * ww "
        f"AND least(hh, cc, ww) > {MIN_DETERMINANT} AS has_model",
        "try_divide(co_hh * hy + co_hc * cy + co_hw * wy, determinant) AS mwh_per_hdd",
        "try_divide(co_hc * hy + co_cc * cy + co_cw * wy, determinant) AS mwh_per_cdd",
        "try_divide(co_hw * hy + co_cw * cy + co_ww * wy, determinant) AS weekend_mwh",
    )
    intercept_sql = (
        "mean_y - mwh_per_hdd * mean_h - mwh_per_cdd * mean_c - weekend_mwh * mean_w"
    )
    return slopes.withColumn("base_mwh", F.expr(intercept_sql))


def _solve(moments: DataFrame, min_days: int) -> DataFrame:
    """Add the coefficients and drop rows with too few days or no unique solution."""
    return _with_coefficients(moments, min_days).filter("has_model").drop("has_model")


def _modelled_mwh(date_col: str) -> Column:
    return F.expr(WEEKDAY_MWH) + F.col("weekend_mwh") * weekend_flag(date_col)


def with_model_predictions(
    daily: DataFrame,
    keys: Sequence[str] = ("region",),
    fitted_on: str = "true",
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Fit a model per ``keys`` and add its coefficients, ``expected_mwh`` and ``residual`` to each row.

    Only rows matching the SQL predicate ``fitted_on`` are used for training, and the ``days`` column
    counts them. Groups with too few training rows or with collinear features are dropped.
    """
    group_window = Window.partitionBy(*keys)
    moments = daily.withColumn("weekend", weekend_flag("date")).withColumns(
        {
            name: moment.over(group_window)
            for name, moment in _moment_aggregates(fitted_on).items()
        }
    )
    return (
        _solve(moments, min_days)
        .select(*daily.columns, "days", *COEFFICIENTS)
        .withColumn("expected_mwh", _modelled_mwh("date"))
        .withColumn("residual", F.expr("demand_mwh - expected_mwh"))
    )


def fit_models(
    daily: DataFrame, keys: Sequence[str] = ("region",), min_days: int = MIN_DAYS
) -> DataFrame:
    """Fit one model per ``keys`` and return its coefficients, RMSE and R-squared.

    The RMSE is computed directly from the residuals, so it stays accurate for a near-perfect fit.
    """
    r_squared_sql = "1 - try_divide(avg(residual * residual), var_pop(demand_mwh))"
    return (
        with_model_predictions(daily, keys, min_days=min_days)
        .groupBy(*keys)
        .agg(
            *(F.max(name).alias(name) for name in ("days", *COEFFICIENTS)),
            F.expr("sqrt(avg(residual * residual)) AS rmse_mwh"),
            F.expr(
                f"IF(min(demand_mwh) < max(demand_mwh), {r_squared_sql}, NULL) AS r_squared"
            ),
        )
    )


def explained_variance(
    daily: DataFrame, keys: Sequence[str], min_days: int = MIN_DAYS
) -> DataFrame:
    """Compute only ``days`` and ``r_squared`` of :func:`fit_models`, avoiding a sort in large searches.

    Groups without a valid model keep their ``days`` and get a null ``r_squared``.
    """
    moments = (
        daily.withColumn("weekend", weekend_flag("date"))
        .groupBy(*keys)
        .agg(*(moment.alias(name) for name, moment in _moment_aggregates().items()))
    )
    variance_ratio_sql = (
        "try_divide(mwh_per_hdd * hy + mwh_per_cdd * cy + weekend_mwh * wy, yy)"
    )
    r_squared_sql = f"IF(has_model, {variance_ratio_sql}, NULL) AS r_squared"
    return _with_coefficients(moments, min_days).selectExpr(
        *keys, "days", r_squared_sql
    )


def weather_year_peaks(
    models: DataFrame, weather: DataFrame, min_days: int = 330
) -> DataFrame:
    """Simulate each region's mean and peak demand for every weather year with at least ``min_days``.

    All days are treated as weekdays to remove day-of-week effects. ``exceedance_probability`` is
    the Weibull plotting position of the peak: 0.1 corresponds to a ten-year return period.
    """
    date_tiebreaker = (-F.unix_date("date")).alias("earliness")
    yearly = (
        weather.withColumnRenamed("energy_region", "region")
        .join(models.select("region", *COEFFICIENTS), "region")
        .withColumn("demand_mwh", F.expr(WEEKDAY_MWH))
        .groupBy("region", F.year("date").alias("weather_year"))
        .agg(
            F.count("*").alias("days"),
            F.min("station_count").alias("min_station_count"),
            F.avg("demand_mwh").alias("avg_demand_mwh"),
            F.max("demand_mwh").alias("peak_demand_mwh"),
            F.max_by("date", F.struct("demand_mwh", date_tiebreaker)).alias(
                "peak_date"
            ),
        )
        .filter(F.col("days") >= min_days)
    )
    region_window = Window.partitionBy("region")
    rank = F.count("*").over(region_window.orderBy(F.desc("peak_demand_mwh")))
    return yearly.withColumn(
        "exceedance_probability", rank / (F.count("*").over(region_window) + 1)
    )


def select_best_bases(daily_by_base: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Select the ``base_c`` with the lowest RMSE per region, breaking ties by the lowest base."""
    region_window = Window.partitionBy("region")
    baseline_rmse = F.when(F.col("base_c") == BASE_TEMP_C, F.col("rmse_mwh"))
    baseline_rmse_col = f"rmse_at_{BASE_TEMP_C}_mwh"
    fit_cols = ("days", "mwh_per_hdd", "mwh_per_cdd", "rmse_mwh", baseline_rmse_col)
    return (
        fit_models(daily_by_base, ("region", "base_c"))
        .withColumn("least", F.min("rmse_mwh").over(region_window))
        .withColumn(baseline_rmse_col, F.max(baseline_rmse).over(region_window))
        .filter(F.col("rmse_mwh") <= F.col("least") * (1 + tolerance))
        .groupBy("region")
        .agg(
            F.min(F.struct(F.col("base_c").alias("best_base_c"), *fit_cols)).alias(
                "best"
            )
        )
        .select("region", "best.*")
    )


def normalize_demand(daily: DataFrame) -> DataFrame:
    """Return yearly mean demand, both actual and normalized to each calendar month's mean weather."""
    month_window = Window.partitionBy("region", F.month("date"))

    def anomaly_effect(slope_col: str, feature_col: str) -> Column:
        return F.col(slope_col) * (
            F.col(feature_col) - F.avg(feature_col).over(month_window)
        )

    weather_effect = anomaly_effect("mwh_per_hdd", FEATURES["h"]) + anomaly_effect(
        "mwh_per_cdd", FEATURES["c"]
    )
    return (
        with_model_predictions(daily)
        .withColumn("normalized", F.col("demand_mwh") - weather_effect)
        .groupBy("region", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("days"),
            F.avg("demand_mwh").alias("avg_demand_mwh"),
            F.avg("normalized").alias("normalized_demand_mwh"),
        )
    )


def find_anomalous_days(
    daily: DataFrame, min_z: float = 3, min_rmse_mwh: float = 0.001
) -> DataFrame:
    """Return days whose absolute residual exceeds ``min_z`` RMSEs, skipping near-perfect fits."""
    rmse = F.sqrt(
        F.avg(F.expr("residual * residual")).over(Window.partitionBy("region"))
    )
    return (
        with_model_predictions(daily)
        .withColumn("rmse_mwh", rmse)
        .withColumn("z_score", F.try_divide("residual", "rmse_mwh"))
        .filter((F.col("rmse_mwh") >= min_rmse_mwh) & (F.abs("z_score") > min_z))
        .select("region", "date", "demand_mwh", "expected_mwh", "z_score")
    )


def warming_bases(shifts_c: Sequence[int] = WARMING_SHIFTS_C) -> list[int]:
    """Return base temperatures for :func:`warming_scenarios`; warming is equivalent to a lower base."""
    return [BASE_TEMP_C - shift for shift in sorted({0, *shifts_c})]


def warming_scenarios(daily_by_base: DataFrame) -> DataFrame:
    """Predict mean and peak demand per warming scenario with the model fitted on observed weather."""
    return (
        with_model_predictions(daily_by_base, fitted_on=f"base_c = {BASE_TEMP_C}")
        .groupBy("region", (BASE_TEMP_C - F.col("base_c")).alias("shift_c"))
        .agg(
            F.count("*").alias("days"),
            F.avg("expected_mwh").alias("avg_demand_mwh"),
            F.max("expected_mwh").alias("peak_demand_mwh"),
        )
    )


def backtest(daily: DataFrame, year: int) -> DataFrame:
    """Run an expanding-window backtest, scoring each month of ``year`` with a fit on all prior days."""
    month_starts = F.lit([dt.date(year, month, 1) for month in range(1, 13)])
    folds = daily.withColumn("month_date", F.explode(month_starts)).filter(
        "date <= last_day(month_date)"
    )
    return (
        with_model_predictions(
            folds, ("region", "month_date"), fitted_on="date < month_date"
        )
        .filter("date >= month_date")
        .groupBy("region", "month_date")
        .agg(
            F.expr("max(days) AS train_days"),
            F.expr("count(*) AS test_days"),
            F.expr("avg(-residual) AS bias_mwh"),
            F.expr("avg(abs(residual)) AS mae_mwh"),
            F.expr("sqrt(avg(residual * residual)) AS rmse_mwh"),
        )
    )


def predict_outlook(models: DataFrame, outlook: DataFrame) -> DataFrame:
    """Predict each market's demand for every day of a weather outlook."""
    return (
        outlook.withColumnRenamed("energy_region", "region")
        .join(models, "region")
        .select(
            "region",
            "target_date",
            "station_count",
            "heating_degree_days",
            "cooling_degree_days",
            _modelled_mwh("target_date").alias("predicted_mwh"),
        )
    )
