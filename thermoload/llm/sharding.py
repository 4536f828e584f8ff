"""Sharding by jump consistent hashing, using only built-in Spark functions.

Based on Lamping and Veach, "A fast, minimal memory, consistent hash algorithm" (2014). A key's
shard depends only on the key and the shard count, with no hash ring. Scaling from ``n`` to
``n + 1`` shards moves ``1 / (n + 1)`` of the keys, all of them to the new shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoload.llm.corpus import (
    attach_results,
    fields,
    key_columns,
    get_shuffle_partitions,
    unique_column_name,
    expand_struct,
)
from thermoload.llm.crowds import salt_hot_keys
from thermoload.operators.joins import LookupTable
from thermoload.runtime.scratch import materialize

# The multiplier of the paper's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
# A key needs about ln(num_shards) jumps. Exceeding this (probability below 1e-50) raises an error.
MAX_JUMPS = 128
RANGES_PER_TASK = 4
# A shard's sorted rows are distributed round-robin over this many buckets to separate duplicates.
INTERLEAVE_FACTOR = 8
# Duplicates of a row whose total size exceeds this are salted and ranked across multiple tasks.
HOT_KEY_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 128


def _decimal_literal(value: int) -> Column:
    return F.lit(str(value)).cast("decimal(20, 0)")


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a 64-bit integer key, matching the reference algorithm."""
    if not 1 <= num_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")

    def to_uint64(value: Column) -> Column:
        # Use decimals because the generator needs wraparound and Spark integers raise on overflow.
        return F.pmod(value, _decimal_literal(2**64)).cast("decimal(20, 0)")

    def advance_lcg(state: Column) -> Column:
        return to_uint64(state * _decimal_literal(LCG_MULTIPLIER) + 1)

    def jump(acc: Column, _: Column) -> Column:
        high_bits = F.call_function("div", acc["state"], _decimal_literal(2**33))
        next_shard = F.floor((acc["next"] + 1) * (float(2**31) / (high_bits + 1)))
        updated = fields(
            state=advance_lcg(acc["state"]), shard=acc["next"], next=next_shard
        )
        return F.when(acc["next"] < num_shards, updated).otherwise(acc)

    def extract_shard(acc: Column) -> Column:
        max_jumps_error = F.raise_error(f"A key needs more than {MAX_JUMPS} jumps.")
        return F.when(acc["next"] < num_shards, max_jumps_error).otherwise(
            acc["shard"].cast("int")
        )

    zero = F.lit(0).cast("bigint")
    initial = fields(
        state=advance_lcg(to_uint64(key.cast("decimal(20, 0)"))), shard=zero, next=zero
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), min(num_shards, MAX_JUMPS)),
        initial,
        jump,
        extract_shard,
    )


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type, hashed as a string. Null keys share one shard."""
    return jump_hash(F.xxhash64(key.cast("string")), num_shards)


def _interleave_rank(rank: Column, total: Column) -> Column:
    """Return a row's position after ``total`` rows are bucketed round-robin and concatenated."""
    bucket = rank % INTERLEAVE_FACTOR
    min_bucket_size, index_in_bucket = (
        F.call_function("div", value, F.lit(INTERLEAVE_FACTOR))
        for value in (total, rank)
    )
    return (
        bucket * min_bucket_size
        + F.least(bucket, total % INTERLEAVE_FACTOR)
        + index_in_bucket
    )


def _compute_range_offsets(key_counts: DataFrame, range_id: Column) -> DataFrame:
    """Return each hash range's row offset in its shard (``before``) and the shard's ``total``.

    The result has a few rows per shuffle partition, or two per shard, regardless of corpus size.
    """
    shard_window = Window.partitionBy("shard")
    offset = F.sum("count").over(shard_window.orderBy("stretch")) - F.col("count")
    total = F.sum("count").over(shard_window)
    return materialize(
        key_counts.groupBy("shard", range_id.alias("stretch"))
        .agg(F.sum("count").alias("count"))
        .select("shard", "stretch", offset.alias("before"), total.alias("total"))
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    shuffle_by: Column | None = None,
    crowd_bytes: int = HOT_KEY_BYTES,
) -> DataFrame:
    """Add each row's ``shard``, based on ``key`` (default ``doc_id``), and its ``slot`` within it.

    Slots are contiguous and zero-based, ordered by a hash of the document and ``shuffle_by``, which
    can be a seed or an epoch. Each shard is split into hash ranges that are ranked in parallel,
    each offset by the row count of the preceding ranges.

    Rows with equal keys, including null, share a shard. Up to eight duplicates of a row are spaced
    an eighth of a shard apart to keep them out of the same training batch. Duplicates whose total
    size exceeds ``crowd_bytes`` are salted across all ranges. Null and empty texts get no special
    handling. Other columns are preserved unless an output column has the same name. Empty input
    gives empty output.
    """
    key = F.col("doc_id") if key is None else key
    sort_col, offset_col, total_col = (
        unique_column_name(docs, name) for name in ("turn", "before", "total")
    )
    sort_key = F.xxhash64(*key_columns().values(), F.lit(shuffle_by))
    sharded = expand_struct(
        docs, fields(shard=shard_for_key(key, num_shards), **{sort_col: sort_key})
    )

    total_bytes = F.sum(
        F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES
    )
    row_count = F.count("*")
    is_hot_key = ((row_count > 1) & (total_bytes > crowd_bytes)).alias("is_crowd")
    key_counts = materialize(
        sharded.groupBy("shard", sort_col).agg(row_count.alias("count"), is_hot_key)
    )
    hot_keys = LookupTable.of(key_counts.filter("is_crowd").select(sort_col))
    if hot_keys.size:
        sharded = salt_hot_keys(sharded, hot_keys)
        key_counts = sharded.select("shard", sort_col, F.lit(1).alias("count"))

    range_bits = math.ceil(
        RANGES_PER_TASK * get_shuffle_partitions(docs) / num_shards
    ).bit_length()
    range_id = F.shiftright(sort_col, 64 - range_bits)
    range_offsets = _compute_range_offsets(key_counts, range_id).toDF(
        "shard", "stretch", offset_col, total_col
    )
    with_offsets = attach_results(
        sharded,
        F.broadcast(range_offsets),
        on={"shard": F.col("shard"), "stretch": range_id},
    )
    range_window = Window.partitionBy("shard", offset_col).orderBy(sort_col, "doc_id")
    ranked = with_offsets.withColumn(
        "slot", F.col(offset_col) + F.row_number().over(range_window) - 1
    )
    return ranked.withColumn(
        "slot", _interleave_rank(F.col("slot"), F.col(total_col))
    ).drop(sort_col, offset_col, total_col)


def write_shards(
    sharded: DataFrame, path: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory and return its manifest.

    Each shard is a ``shard=<number>`` partition of Parquet files. Each file holds a sorted range of
    ``rows_per_file`` slots, so no task has to write a whole shard. The manifest lists the
    ``shard``, ``file``, ``first_slot`` and ``n_rows`` of every file. Raises an error if ``path``
    already exists.
    """
    file_index = F.floor(F.col("slot") / rows_per_file)
    (
        sharded.repartition("shard", file_index)
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .option("maxRecordsPerFile", rows_per_file)
        .parquet(path)
    )
    written_df = sharded.sparkSession.read.schema("slot bigint, shard int").parquet(
        path
    )
    return written_df.groupBy("shard", F.col("_metadata.file_path").alias("file")).agg(
        F.min("slot").alias("first_slot"), F.count("*").alias("n_rows")
    )
