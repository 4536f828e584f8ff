"""Demand model queries: sensitivities, weather-normalized demand, anomalies and forecasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.jobs.training import TrainingResult, train_forecaster
from thermoload.models import degree_day, robust
from thermoload.operators import forecasts, regional, territories
from thermoload.operators.analysis import ANALYSIS_START
from thermoload.operators.quality import STUDY_START, WEATHER_HISTORY_START
from thermoload.plans import layers
from thermoload.plans.layers import TODAY, market_days
from thermoload.runtime.scratch import materialize, create_scratch_folder
from thermoload.sources.landing import read_landed


def _market_days_by_base(
    spark: SparkSession, data_dir: str, bases_c: Sequence[int]
) -> DataFrame:
    weather = regional.degree_days_by_base(
        layers.clean_weather(spark, data_dir), bases_c
    )
    return regional.join_weather_with_daily_demand(
        weather, layers.market_demand(spark, data_dir)
    )


def _trained_forecaster(spark: SparkSession, data_dir: str) -> TrainingResult:
    joined_df = layers.weather_with_demand(spark, data_dir, ANALYSIS_START)
    return train_forecaster(
        joined_df, ANALYSIS_START.year, create_scratch_folder(spark, "forecaster")
    )


def degree_day_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's base load, degree-day coefficients and weekend effect."""
    return degree_day.fit_models(market_days(spark, data_dir))


def weather_year_peak_risk(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Estimate each market's annual peak probabilities by simulating all past weather years."""
    # Materialize one row per market and day so that fitting and simulation share one source scan.
    weather = materialize(layers.market_weather(spark, data_dir, WEATHER_HISTORY_START))
    study_weather = weather.filter(F.col("date") >= STUDY_START)
    train_df = regional.join_weather_with_daily_demand(
        study_weather, layers.market_demand(spark, data_dir)
    )
    historical_weather = weather.filter(F.col("date") <= today)
    return degree_day.weather_year_peaks(
        degree_day.fit_models(train_df), historical_weather
    )


def balance_point_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the degree-day base temperature that best fits each market's demand."""
    daily_df = _market_days_by_base(spark, data_dir, degree_day.CANDIDATE_BASES_C)
    return degree_day.select_best_bases(daily_df)


def weather_normalized_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's weather-normalized annual demand."""
    return degree_day.normalize_demand(market_days(spark, data_dir))


def demand_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find market days with anomalous demand after accounting for weather and day of week."""
    return degree_day.find_anomalous_days(market_days(spark, data_dir))


def warming_scenario_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's mean and peak demand if its weather had been up to three degrees warmer."""
    daily_df = _market_days_by_base(spark, data_dir, degree_day.warming_bases())
    return degree_day.warming_scenarios(daily_df)


def demand_forecast_backtest(
    spark: SparkSession, data_dir: str, year: int = TODAY.year
) -> DataFrame:
    """Backtest the degree-day model over ``year`` with monthly refits and return its errors."""
    return degree_day.backtest(market_days(spark, data_dir), year)


def demand_outlook(
    spark: SparkSession, data_dir: str, today: dt.date = TODAY
) -> DataFrame:
    """Predict each market's daily demand after ``today`` from the latest weather forecasts."""
    future_df = read_landed(spark, data_dir, "weather_forecasts").filter(
        F.col("target_date") > today
    )
    latest_df = forecasts.current_forecasts(forecasts.filter_valid_forecasts(future_df))
    outlook = forecasts.market_outlook(latest_df)
    return degree_day.predict_outlook(degree_day_regression(spark, data_dir), outlook)


def area_robust_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weather response model per local utility that is robust to outlier meter readings."""
    boxes = read_landed(spark, data_dir, "service_areas")
    weather = territories.area_daily_weather(
        layers.clean_weather(spark, data_dir), boxes
    )
    train_df = regional.join_weather_with_daily_demand(
        weather, layers.clean_demand(spark, data_dir)
    )
    return robust.fit_robust_models(train_df)


def demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the day-ahead forecaster on one year and return its predictions for the next."""
    training_result = _trained_forecaster(spark, data_dir)
    training_result.report_errors()
    return training_result.predictions.select(
        "region", "date", "target_demand", "demand_lag1", "predicted_mwh"
    )


def peak_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the peak-day classifier on one year and return its probabilities for the next."""
    training_result = _trained_forecaster(spark, data_dir)
    training_result.report_peak_auc()
    return training_result.predictions.select(
        "region", "date", "threshold_mwh", "is_peak", "peak_probability"
    )
