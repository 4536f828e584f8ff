"""Station locations, metadata history, reporting gaps, temperature anomalies and trends.

Observations can be heavily skewed toward one ID, such as the one shared by all unregistered sites.
Every operator therefore aggregates to at most one row per station and day before sorting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoload.functions.dates import (
    lowest_set_bit,
    month_start,
    pack_days,
    unpack_days,
)
from thermoload.functions.geo import HAS_VALID_COORDINATES
from thermoload.functions.rounding import from_hundredths, from_tenths, to_tenths
from thermoload.functions.temperature import mean_twentieths
from thermoload.operators.quality import WEATHER_HISTORY_START
from thermoload.operators.windows import greatest_per_key
from thermoload.runtime.scratch import materialize

MIN_DAYS_PER_MONTH = 20
METADATA_COLUMNS = ("latitude", "longitude", "elevation", "name")


def station_locations(weather: DataFrame) -> DataFrame:
    """Count ``observations`` per station and reported location."""
    by_location = weather.groupBy("station", "latitude", "longitude")
    return by_location.agg(F.count("*").alias("observations"))


def current_positions(weather: DataFrame) -> DataFrame:
    """Return each station's latest valid coordinates.

    Ties are broken by highest latitude, then highest longitude.
    """
    return (
        weather.filter(HAS_VALID_COORDINATES)
        .groupBy("station", "latitude", "longitude")
        .agg(F.max("date").alias("date"))
        .groupBy("station")
        .agg(F.max(F.struct("date", "latitude", "longitude")).alias("latest"))
        .select("station", "latest.latitude", "latest.longitude")
    )


def station_history(weather: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name, location and elevation.

    If a date has conflicting metadata, the greatest struct is used. ``valid_to`` is exclusive, and
    null for the current version.

    Metadata rarely changes, so a block of days with constant metadata is reduced to its first day
    before daily change detection. This avoids two shuffles of all observations.
    """
    block_keys = ["station", "block"]
    with_epoch_day = weather.withColumn("day", F.unix_date("date"))
    packed = materialize(pack_days(with_epoch_day, "station", *METADATA_COLUMNS))
    metadata = packed.select(
        *block_keys, F.struct(*METADATA_COLUMNS).alias("description"), "mask"
    )
    unchanged_blocks = (
        metadata.groupBy(*block_keys)
        .agg(
            F.count("*").alias("variants"),
            F.max(F.struct("description", "mask")).alias("only"),
        )
        .filter("variants = 1")
        .select(
            *block_keys, "only.description", lowest_set_bit("only.mask").alias("start")
        )
    )
    candidates = metadata.join(
        unchanged_blocks, [*block_keys, "description"], "left"
    ).select(*block_keys, "description", F.coalesce("start", "mask").alias("mask"))
    daily = greatest_per_key(
        unpack_days(candidates), ["station", "day"], ["description"]
    )

    station_window = Window.partitionBy("station").orderBy("day")
    changes = daily.withColumn(
        "before", F.lag("description").over(station_window)
    ).filter("description IS DISTINCT FROM before")
    return changes.select(
        "station",
        F.row_number().over(station_window).alias("version"),
        F.date_from_unix_date("day").alias("valid_from"),
        F.date_from_unix_date(F.lead("day").over(station_window)).alias("valid_to"),
        *(
            f"description.{field}"
            for field in ("name", "latitude", "longitude", "elevation")
        ),
    )


def find_reporting_gaps(
    silver: DataFrame,
    today: dt.date,
    since: dt.date = WEATHER_HISTORY_START,
    min_days: int = 7,
) -> DataFrame:
    """Find gaps of at least ``min_days`` missing days between a station's consecutive reports.

    Such a gap can't occur between two dates in the same bucket of ``min_days + 1`` days, so only
    the first and last date of each bucket are shuffled.
    """
    date_bucket = F.floor(F.unix_date("date") / (min_days + 1))
    bucket_bounds = (
        silver.filter(F.col("date").between(since, today))
        .groupBy("station", date_bucket)
        .agg(F.min("date").alias("first"), F.max("date").alias("last"))
    )
    previous_date = F.lag("last").over(Window.partitionBy("station").orderBy("first"))
    return bucket_bounds.select(
        "station",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("first", 1).alias("gap_end"),
        (F.datediff("first", previous_date) - 1).alias("missing_days"),
    ).filter(F.col("missing_days") >= min_days)


def monthly_temperatures(
    silver: DataFrame, min_days: int = MIN_DAYS_PER_MONTH
) -> DataFrame:
    """Compute ``avg_temp_c`` per station and month, as in the monthly summary.

    A month must have at least ``min_days`` readings of both maximum and minimum temperature.
    """
    return (
        silver.groupBy("station", month_start().alias("month_date"))
        .agg(
            from_tenths(F.avg(mean_twentieths()) / 2).alias("avg_temp_c"),
            F.least(F.count("temp_max_c"), F.count("temp_min_c")).alias("days"),
        )
        .filter(F.col("avg_temp_c").isNotNull() & (F.col("days") >= min_days))
        .drop("days")
    )


def archive_temperatures(archive: DataFrame) -> DataFrame:
    """Average the monthly archive per station and month, like :func:`monthly_temperatures`.

    Values outside -90 to 60 degrees, such as missing-value sentinels, are excluded.
    """
    return (
        archive.filter("temp_mean BETWEEN -900 AND 600")
        .groupBy("station", month_start("month_date").alias("month_date"))
        .agg(from_tenths(F.avg("temp_mean")).alias("avg_temp_c"))
    )


def temperature_anomalies(monthly_temps: DataFrame, min_years: int = 3) -> DataFrame:
    """Compute how :func:`monthly_temperatures` deviate from each station's calendar-month mean."""
    month_window = Window.partitionBy("station", "month")
    with_totals = (
        monthly_temps.withColumn("month", F.month("month_date"))
        .withColumn("hundredths", to_tenths("avg_temp_c") * 10)
        .withColumn("total", F.sum("hundredths").over(month_window))
        .withColumn("normal_years", F.count("*").over(month_window))
    )
    anomaly = F.expr("(hundredths * normal_years - total) / normal_years")
    return with_totals.filter(F.col("normal_years") >= min_years).select(
        "station",
        F.year("month_date").alias("year"),
        "month",
        "avg_temp_c",
        from_hundredths(F.expr("total / normal_years")).alias("normal_temp_c"),
        from_hundredths(anomaly).alias("anomaly_c"),
        "normal_years",
    )


def temperature_trends(anomalies: DataFrame, min_months: int = 36) -> DataFrame:
    """Compute the least-squares slope of each station's anomalies, in degrees per decade."""
    slope = F.expr("regr_slope(anomaly_c, (year - 2000) * 12 + month) * 120")
    trend = F.when(F.min("anomaly_c") < F.max("anomaly_c"), slope).otherwise(0.0)
    return (
        anomalies.groupBy("station")
        .agg(
            F.count("*").alias("months"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            trend.alias("trend_c_per_decade"),
        )
        .filter(F.col("months") >= min_months)
    )
