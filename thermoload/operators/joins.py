"""Joins that handle skewed keys and lookup tables too large to broadcast."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from thermoload.runtime.scratch import materialize, materialize_with_size

BROADCAST_LIMIT_SETTING = "spark.thermoload.broadcastLimitBytes"
# If the setting is absent, the limit is the smaller of this and a fraction of the driver heap.
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
HEAP_FRACTION = 1 / 16

ROWS_PER_TASK = 2_000_000
SAMPLED_ROWS_PER_TASK = 200
MAX_SALTED_KEYS = 100_000

# Each Bloom filter block is one row. This sizing gives a false positive rate of about 0.1%.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32
BYTES_PER_BLOCK = 160


def name_besides(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Conservatively estimate the size in bytes of a scalar or struct value in a hash table."""
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(32),
        )
    if isinstance(kind, (StringType, BinaryType)):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint")
    if isinstance(kind, (ArrayType, MapType)):
        raise TypeError("The size of a lookup with arrays or maps can't be estimated.")
    return F.lit(16)


def _hash_join_key(rows: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, cast to the types in ``rows`` so that both sides hash consistently."""
    return F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in on)
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialized table and its estimated size in bytes, reusable across joins."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> LookupTable:
        """Eagerly materialize ``rows`` and estimate their size in the same pass."""
        column_sizes = (
            _estimate_bytes(F.col(field.name), field.dataType) for field in rows.schema
        )
        return cls(*materialize_with_size(rows, sum(column_sizes, F.lit(32))))

    @property
    def _limit(self) -> int:
        spark = self.rows.sparkSession
        max_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
        default_limit = min(DEFAULT_BROADCAST_LIMIT, max_heap_bytes * HEAP_FRACTION)
        return int(spark.conf.get(BROADCAST_LIMIT_SETTING, None) or default_limit)

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast limit."""
        return self.size <= self._limit

    def renamed(self, *names: str) -> LookupTable:
        """Return this table with its columns renamed to ``names``."""
        return LookupTable(self.rows.toDF(*names), self.size)

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``rows`` to this table with a broadcast or salted join; see :func:`lookup_join`."""
        if self.is_small:
            return rows.join(F.broadcast(self.rows), list(on), how)
        return salted_join(rows, self.rows, on, how)

    def sift(self, rows: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches without shuffling them.

        Above the broadcast limit, a split-block Bloom filter of the keys is broadcast instead of
        the table. The filter is capped at the limit, at the cost of more false positives.
        """
        if self.is_small:
            return self.join(rows, on, "left_semi"), self.join(rows, on, "left_anti")
        num_blocks = min(
            math.ceil(self.rows.count() / KEYS_PER_BLOCK),
            self._limit // BYTES_PER_BLOCK,
        )
        if num_blocks < 1:
            return rows, rows.limit(0)
        block_col = name_besides("block", rows)
        bits_col = name_besides("bits", rows)
        key_hash = _hash_join_key(rows, on)
        hash_exprs = F.pmod(key_hash, num_blocks).alias(block_col), F.xxhash64(
            key_hash
        ).alias(bits_col)
        masks = {
            name_besides(
                f"word_{n}", rows
            ): f"shiftleft(1L, int(shiftright({bits_col}, {6 * n}) & 63))"
            for n in range(WORDS_PER_BLOCK)
        }
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items()
        )
        bloom_filter = materialize(
            self.rows.select(*hash_exprs).groupBy(block_col).agg(*word_aggs)
        )
        bit_checks = (F.expr(f"({word} & {mask}) != 0") for word, mask in masks.items())
        might_match = reduce(operator.and_, bit_checks).eqNullSafe(True)
        probed = rows.select("*", *hash_exprs).join(
            F.broadcast(bloom_filter), block_col, "left"
        )
        temp_cols = (block_col, bits_col, *masks)
        return probed.filter(might_match).drop(*temp_cols), probed.filter(
            ~might_match
        ).drop(*temp_cols)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large table to a smaller lookup table whose size grows with the data.

    The lookup is eagerly materialized and sized. Within the broadcast limit it is broadcast, so
    ``rows`` isn't shuffled; otherwise :func:`salted_join` is used. ``how`` must be an inner or any
    left join type.
    """
    return LookupTable.of(lookup).join(rows, on, how)


def sparse_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`lookup_join`, but for low match rates: only possible matches are shuffled.

    ``how`` is ``inner``, ``left_semi``, ``left`` or ``left_anti``. Above the broadcast limit, the
    last two scan ``rows`` twice.
    """
    lookup_table = LookupTable.of(lookup)
    if lookup_table.is_small:
        return lookup_table.join(rows, on, how)
    candidates, unmatched = lookup_table.sift(rows, on)
    joined = lookup_table.join(candidates, on, how)
    keep_unmatched = {
        "inner": False,
        "left_semi": False,
        "left": True,
        "left_anti": True,
    }[how]
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keep_unmatched
        else joined
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run a shuffle join that salts hot keys to spread their rows across tasks.

    Hot keys are detected by sampling, and only their lookup rows are replicated, once per salt.
    Sampling affects partitioning but not the result: an undetected hot key is joined unsalted.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / rows_per_task)
    key_col, tasks_col, salt_col = (
        name_besides(name, rows, lookup) for name in ("key", "tasks", "salt")
    )
    key_hash = _hash_join_key(rows, on).alias(key_col)
    hot_keys = materialize(
        rows.select(key_hash)
        .sample(fraction, seed=0)
        .groupBy(key_col)
        .agg(
            F.ceil(F.count("*") / (fraction * rows_per_task))
            .cast("int")
            .alias(tasks_col)
        )
        .filter(F.col(tasks_col) > 1)
        .orderBy(F.desc(tasks_col))
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = F.coalesce(tasks_col, F.lit(1))

    def add_salt(df: DataFrame, value: Column) -> DataFrame:
        with_task_counts = df.select("*", key_hash).join(
            F.broadcast(hot_keys), key_col, "left"
        )
        return with_task_counts.withColumn(salt_col, value).drop(key_col, tasks_col)

    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salted_rows = add_salt(rows, F.pmod(F.spark_partition_id(), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [*on, salt_col], how).drop(salt_col)


def as_of_join(
    rows: DataFrame, history: DataFrame, key: str, time_col: str, history_time_col: str
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key at or before ``time_col``.

    Both sides must have one row per key and day or year, which bounds the size of each window
    partition. The inputs are unioned and the history is forward-filled, avoiding a range join.
    """
    history_struct = F.struct(*(name for name in history.columns if name != key))
    entries = history.select(
        key, F.col(history_time_col).alias(time_col), history_struct.alias("_entry")
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(time_col, F.col("_entry").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.unionByName(entries, allowMissingColumns=True)
        .withColumn("_latest", F.last("_entry", ignorenulls=True).over(fill_window))
        .filter("_entry IS NULL")
        .select(*rows.columns, "_latest.*")
    )
