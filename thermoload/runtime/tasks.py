"""Task counts that scale with input size, for stages that hold all of a task's rows in memory.

Daily records take a few bytes each in Parquet, so one scan task reads tens of millions. Map-side
aggregation on a nearly unique key fills a hash table without reducing the data. Repartitioning by
key first costs the same shuffle and gives every task a fixed amount of data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# On-disk size of roughly a million rows.
WEATHER_BYTES_PER_TASK = 6 * 1024 * 1024
DEMAND_BYTES_PER_TASK = 2 * 1024 * 1024
# Shuffles with up to this many partitions stream to disk. Above it, map tasks buffer their output.
BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
DEFAULT_BYPASS_MERGE_THRESHOLD = 200
# Approximate memory cost of a row in an aggregation, relative to one in a shuffle buffer.
GROUPED_ROW_COST = 3
MAX_TASK_SIZE_FACTOR = 4
# The shuffle buffer is negligible for input splits up to this on-disk size.
SMALL_SPLIT_BYTES = 8 * 1024 * 1024


def _stored_bytes(rows: DataFrame) -> int | None:
    """Return the total size of the source tables of ``rows``, or ``None`` if unknown."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    default_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return input_bytes if input_bytes < default_bytes else None


def estimate_task_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate a task count from the input size of ``rows``, with at least one task per core.

    Falls back to the session's number of shuffle partitions if the size is unknown.
    """
    spark = rows.sparkSession
    input_bytes = _stored_bytes(rows)
    if input_bytes is None:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(input_bytes / bytes_per_task)
    )


def estimate_low_memory_task_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Like :func:`estimate_task_count`, capped at the bypass merge threshold if that saves memory.

    The cap makes tasks up to ``MAX_TASK_SIZE_FACTOR`` times the target size, but scan tasks no
    longer need to buffer their entire input split.
    """
    spark = rows.sparkSession
    input_bytes = _stored_bytes(rows)
    sc = spark.sparkContext
    num_tasks = estimate_task_count(rows, bytes_per_task)
    threshold = int(
        sc.getConf().get(BYPASS_MERGE_THRESHOLD_SETTING)
        or DEFAULT_BYPASS_MERGE_THRESHOLD
    )
    max_tasks = MAX_TASK_SIZE_FACTOR * threshold
    if (
        input_bytes is None
        or not sc.defaultParallelism <= threshold < num_tasks <= max_tasks
    ):
        return num_tasks
    num_splits = (
        spark.conf.get("spark.sql.files.minPartitionNum", None) or sc.defaultParallelism
    )
    max_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    buffer_cost = min(input_bytes / int(num_splits), max_split_bytes)
    aggregation_cost = GROUPED_ROW_COST * input_bytes / threshold
    return (
        threshold
        if buffer_cost > max(aggregation_cost, SMALL_SPLIT_BYTES)
        else num_tasks
    )
