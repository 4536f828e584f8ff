"""Impute a station's missing daily temperatures from neighboring stations.

A *record* is one station's time series within a one-degree grid cell. Its *baseline* on a date is
the mean of the cell's other records, and its *offset* is its mean deviation from that baseline.
Baselines are derived from each cell's daily total, which avoids a pairwise join of stations.

Readings are shuffled once, by cell and 64-day block. Gaps are then detected with one bitmask of
observed days per record and block, so a missing day produces a row only if it can be imputed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoload.functions.dates import day_bit, day_block
from thermoload.functions.geo import HAS_VALID_COORDINATES
from thermoload.operators.cleaning import temperature_readings
from thermoload.operators.quality import WEATHER_HISTORY_START
from thermoload.runtime.scratch import materialize
from thermoload.runtime.tasks import WEATHER_BYTES_PER_TASK, estimate_task_count

RECORD_KEY = ("station", "cell_lat", "cell_lon")
CELL_BLOCK_KEY = ("cell_lat", "cell_lon", "block")


def _build_record_blocks(
    readings: DataFrame, min_neighbors: int, num_partitions: int
) -> DataFrame:
    """Aggregate observed ``days``, their ``mask`` and baseline deviations per record and block.

    ``baselines`` holds the daily cell means used to impute missing values. Each day's mean is
    stored on only one of the cell's records.
    """
    cell_day_window = Window.partitionBy("day", *CELL_BLOCK_KEY).orderBy("day")
    baseline = F.expr(
        f"IF(records > {min_neighbors}, (total - temp_avg_c) / (records - 1), NULL)"
    )
    deviation = F.col("temp_avg_c") - baseline
    should_store_baseline = F.expr(f"turn = 1 AND records >= {min_neighbors}")
    cell_baseline = F.expr("struct(day, total / records AS baseline)")
    return (
        readings.repartition(num_partitions, *CELL_BLOCK_KEY)
        .groupBy(*RECORD_KEY, "block", "day")
        .agg((F.avg("twentieths") / 20).alias("temp_avg_c"))
        .select(
            "*",
            F.sum("temp_avg_c").over(cell_day_window).alias("total"),
            F.count("*").over(cell_day_window).alias("records"),
            F.row_number().over(cell_day_window).alias("turn"),
        )
        .groupBy(*RECORD_KEY, "block")
        .agg(
            F.collect_list(F.struct("day", "temp_avg_c")).alias("days"),
            F.bit_or(day_bit()).alias("mask"),
            F.sum(deviation).alias("departures"),
            F.count(deviation).alias("shared_days"),
            F.collect_list(F.when(should_store_baseline, cell_baseline)).alias(
                "baselines"
            ),
        )
    )


def _find_incomplete_blocks(
    blocks: DataFrame, min_overlap_days: int, num_partitions: int
) -> DataFrame:
    """Find incomplete blocks between the ``first`` and ``last`` day of records with an offset."""
    # A record has one row per block, so the date range bounds the size of these windows.
    record_window = Window.partitionBy(*RECORD_KEY).orderBy("block")
    full_record_window = record_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_bounds = {"first": F.array_min("days.day"), "last": F.array_max("days.day")}
    return (
        blocks.withColumns(day_bounds)
        .drop("days", "baselines")
        .repartition(num_partitions, *RECORD_KEY)
        .select(
            *RECORD_KEY,
            "mask",
            F.col("block").alias("own_block"),
            F.coalesce(F.lead("block").over(record_window) - 1, "block").alias(
                "last_block"
            ),
            F.min("first").over(full_record_window).alias("first"),
            F.max("last").over(full_record_window).alias("last"),
            F.sum("departures").over(full_record_window).alias("departures"),
            F.sum("shared_days").over(full_record_window).alias("shared_days"),
        )
        .filter(F.col("shared_days") >= min_overlap_days)
        .withColumn("offset", F.try_divide("departures", "shared_days"))
        .withColumn("block", F.explode(F.sequence("own_block", "last_block")))
        .withColumn("mask", F.expr("IF(block = own_block, mask, 0L)"))
        .filter("~mask != 0")
    )


def fill_temperatures(
    silver: DataFrame,
    end: dt.date,
    start: dt.date = WEATHER_HISTORY_START,
    min_neighbors: int = 3,
    min_overlap_days: int = 30,
) -> DataFrame:
    """Return each record's daily mean temperatures, with interior gaps imputed as ``is_filled`` rows.

    An imputed value is the baseline plus the offset. A baseline requires ``min_neighbors`` other
    records, and an offset requires ``min_overlap_days`` days with both an observation and a
    baseline. Imputed values are never used to impute other values.
    """
    cell_cols = F.expr("int(floor(latitude)) AS cell_lat"), F.expr(
        "int(floor(longitude)) AS cell_lon"
    )
    readings = (
        temperature_readings(
            silver.filter(F.col("date").between(start, end)).filter(
                HAS_VALID_COORDINATES
            )
        )
        .withColumn("day", F.unix_date("date"))
        .select("station", *cell_cols, day_block(), "day", "twentieths")
    )
    num_partitions = estimate_task_count(readings, WEATHER_BYTES_PER_TASK)
    blocks = materialize(_build_record_blocks(readings, min_neighbors, num_partitions))
    baselines = (
        blocks.filter(F.size("baselines") > 0)
        .repartition(num_partitions, *CELL_BLOCK_KEY)
        .groupBy(*CELL_BLOCK_KEY)
        .agg(F.flatten(F.collect_list("baselines")).alias("baselines"))
    )

    date_sql = "date_from_unix_date(day) AS date"
    imputed = (
        _find_incomplete_blocks(blocks, min_overlap_days, num_partitions)
        .join(baselines, list(CELL_BLOCK_KEY))
        .select("*", F.inline("baselines"))
        .filter("day BETWEEN first AND last AND bit_get(mask, day & 63) = 0")
        .selectExpr(
            *RECORD_KEY,
            date_sql,
            "baseline + offset AS temp_avg_c",
            "true AS is_filled",
        )
    )
    observed = blocks.select(*RECORD_KEY, F.inline("days"))
    return observed.selectExpr(
        *RECORD_KEY, date_sql, "temp_avg_c", "false AS is_filled"
    ).union(imputed)
