"""Transform raw data into bronze (typed, unfiltered) and silver (standard units, validated).

Audit columns start with an underscore. The jobs add them when they write a table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.functions.evaluation import evaluate_once
from thermoload.functions.markets import market_codes
from thermoload.functions.parsing import parse_number, parse_period
from thermoload.functions.temperature import mean_twentieths
from thermoload.operators.quality import (
    STUDY_START,
    TEMPERATURE_RULES,
    VALID_DEMAND,
    passes_drop_rules,
)
from thermoload.sources.schemas import WEATHER_MEASURES

ACTUAL_DEMAND, FORECAST_DEMAND = "D", "DF"
SCORED_MEASURES = ("temp_max", "temp_min", "precipitation")


def with_audit_columns(df: DataFrame, source: str) -> DataFrame:
    """Add the ingestion timestamp and source label."""
    return df.withColumns(
        {"_ingested_at": F.current_timestamp(), "_source": F.lit(source)}
    )


def without_audit_columns(df: DataFrame) -> DataFrame:
    """Drop the underscore-prefixed audit columns."""
    return df.drop(*(name for name in df.columns if name.startswith("_")))


def with_celsius(raw: DataFrame) -> DataFrame:
    """Add ``temp_max_c`` and ``temp_min_c``, which the temperature validation rules use."""
    return raw.selectExpr(
        "*", "temp_max / 10 AS temp_max_c", "temp_min / 10 AS temp_min_c"
    )


def convert_weather(bronze: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert observations to standard units and add a 0-3 completeness score, without validation."""
    score_sql = " + ".join(f"int({measure} IS NOT NULL)" for measure in SCORED_MEASURES)
    return with_celsius(bronze).selectExpr(
        "station",
        "date",
        "name AS station_name",
        "latitude",
        "longitude",
        "elevation",
        "temp_max_c",
        "temp_min_c",
        "precipitation / 10 AS precipitation_mm",
        "snowfall / 10 AS snowfall_cm",
        "snow_depth AS snow_depth_mm",
        *(f"{measure}_attrs" for measure in WEATHER_MEASURES),
        f"{score_sql} AS data_quality_score",
        "group_ AS station_group",
        *passthrough_cols,
    )


def clean_weather(bronze: DataFrame) -> DataFrame:
    """Build silver observations by converting units and dropping rows with invalid temperatures."""
    return convert_weather(bronze).filter(passes_drop_rules(TEMPERATURE_RULES))


def temperature_readings(silver: DataFrame) -> DataFrame:
    """Keep rows that have both temperatures and add their mean in ``twentieths`` of a degree."""
    complete_readings = silver.filter(
        "temp_max_c IS NOT NULL AND temp_min_c IS NOT NULL"
    )
    return complete_readings.withColumn("twentieths", mean_twentieths())


def parse_demand(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse every raw demand row into the bronze schema. Malformed values become null."""
    with_date = raw.withColumn("date", evaluate_once(parse_period("period")))
    return with_date.withColumn(
        "demand_mwh", evaluate_once(parse_number("value"))
    ).selectExpr(
        "date",
        "respondent AS region_code",
        "respondent_name AS region_name",
        "type AS data_type",
        "type_name AS data_type_name",
        "demand_mwh",
        "value_units AS units",
        *passthrough_cols,
    )


def filter_actual_demand(bronze: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Keep actual demand rows, excluding forecasts, generation and interchange."""
    return bronze.filter(F.col("data_type") == ACTUAL_DEMAND).select(
        "date", "region_code", "region_name", "demand_mwh", "units", *passthrough_cols
    )


def clean_demand(bronze: DataFrame) -> DataFrame:
    """Build silver demand from the actual demand rows that pass validation."""
    return filter_actual_demand(bronze).filter(passes_drop_rules([VALID_DEMAND]))


def clean_demand_forecasts(bronze: DataFrame) -> DataFrame:
    """Return the regions' published day-ahead demand forecasts that pass validation."""
    return bronze.filter(F.col("data_type") == FORECAST_DEMAND).filter(
        passes_drop_rules([VALID_DEMAND])
    )


def select_requested_demand(
    bronze: DataFrame,
    end: dt.date,
    start: dt.date = STUDY_START,
    regions: Sequence[str] = tuple(market_codes()),
    data_type: str = ACTUAL_DEMAND,
) -> DataFrame:
    """Filter and sort rows to match an API request for the given regions, dates and data type.

    The input partition ID breaks ties, so the sort can split a skewed region-date key.
    """
    selected = bronze.filter(
        F.col("region_code").isin(list(regions))
        & (F.col("data_type") == data_type)
        & F.col("date").between(start, end)
    )
    return selected.orderBy("region_code", "date", F.spark_partition_id())
