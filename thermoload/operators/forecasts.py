"""Temperature forecast validation, deduplication, market aggregation and error metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.functions.dates import utc_date
from thermoload.functions.evaluation import evaluate_once
from thermoload.functions.markets import MARKETS, UNMAPPED, Market, energy_region
from thermoload.functions.rounding import from_tenths
from thermoload.functions.temperature import (
    BASE_TEMP_C,
    cooling_twentieths,
    heating_twentieths,
    mean_twentieths,
)
from thermoload.operators.cleaning import temperature_readings, with_celsius
from thermoload.operators.quality import TEMPERATURE_RULES, passes_drop_rules
from thermoload.operators.windows import greatest_per_key

FORECAST_KEY = ("station", "target_date")


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts that have both temperatures and pass the observation validation rules."""
    return temperature_readings(
        with_celsius(forecasts).filter(passes_drop_rules(TEMPERATURE_RULES))
    )


def current_forecasts(valid: DataFrame) -> DataFrame:
    """Return the latest forecast per station and target date, preferring the warmest on ties."""
    order_cols = ["issued_at", "temp_max_c", "temp_min_c", "latitude", "longitude"]
    return greatest_per_key(valid, FORECAST_KEY, order_cols)


def market_outlook(
    latest_forecasts: DataFrame,
    markets: Sequence[Market] = MARKETS,
    base_c: float = BASE_TEMP_C,
) -> DataFrame:
    """Aggregate forecast temperature and degree days by market and target date."""
    mean_temp = mean_twentieths()
    measures = {
        "avg_temp_c": mean_temp,
        "heating_degree_days": heating_twentieths(mean_temp, base_c),
        "cooling_degree_days": cooling_twentieths(mean_temp, base_c),
    }
    return (
        latest_forecasts.withColumn(
            "energy_region", evaluate_once(energy_region(markets))
        )
        .filter(F.col("energy_region") != UNMAPPED)
        .groupBy("energy_region", "target_date")
        .agg(
            F.count("*").alias("station_count"),
            *(
                from_tenths(F.avg(measure) / 2).alias(name)
                for name, measure in measures.items()
            ),
        )
    )


def forecast_errors(
    valid: DataFrame, silver: DataFrame, markets: Sequence[Market] = MARKETS
) -> DataFrame:
    """Compute forecast bias, MAE and RMSE by market and lead time.

    Forecasts span months while observations span a century, so the forecast date range is pushed
    down to the observation scan. Identical forecasts are pre-aggregated to reduce the join input.
    """
    in_forecast_range = F.col("date").between(
        valid.agg(F.min("target_date")).scalar(),
        valid.agg(F.max("target_date")).scalar(),
    )
    observations = (
        temperature_readings(silver.filter(in_forecast_range))
        .groupBy("station", F.col("date").alias("target_date"))
        .agg(F.avg("twentieths").alias("observed"))
    )
    forecast_counts = valid.groupBy(
        "station",
        "target_date",
        energy_region(markets).alias("energy_region"),
        F.datediff("target_date", utc_date("issued_at")).alias("lead_days"),
        "twentieths",
    ).agg(F.count("*").alias("copies"))
    return (
        forecast_counts.join(observations, ["station", "target_date"])
        .withColumn("error", F.expr("(twentieths - observed) / 20"))
        .groupBy("energy_region", "lead_days")
        .agg(
            F.expr("sum(copies) AS forecasts"),
            F.expr("sum(copies * error) / sum(copies) AS bias_c"),
            F.expr("sum(copies * abs(error)) / sum(copies) AS mae_c"),
            F.expr("sqrt(sum(copies * error * error) / sum(copies)) AS rmse_c"),
        )
    )
