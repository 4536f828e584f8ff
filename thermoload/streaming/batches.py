"""Log-structured tables that store each micro-batch's changes as one Parquet segment.

Segments are merged on read. To limit their number, every eighth batch compacts the previous seven
into its own segment, every 64th the previous seven compacted segments, and so on: the base-8 digits
of the batch ID identify the active segments. A batch never overwrites a segment that the previous
batch needs, so replays are safe. The first batch, usually the whole backlog, is never compacted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.operators.joins import lookup_join
from thermoload.runtime import files
from thermoload.runtime.scratch import materialize
from thermoload.sinks.tables import (
    MissingTableError,
    Partitioning,
    StoredTable,
    cluster,
)

SEGMENTS_PER_FOLD = 8

TableSelector = Callable[[StoredTable], DataFrame]


def get_active_segments(batch_id: int) -> list[str]:
    """Return the active segment names after a batch, oldest first; the last is the batch's own."""
    names, level = [], 0
    while batch_id > 0:
        batch_id, digit = divmod(batch_id, SEGMENTS_PER_FOLD)
        names[:0] = [f"level_{level}_{index}" for index in range(digit)]
        level += 1
    return [] if batch_id < 0 else ["first", *names]


@dataclass(frozen=True)
class PartialAggregateTable:
    """Partial aggregates merged by ``combine``, whose result must not depend on the batching."""

    spark: SparkSession
    path: str
    partitioning: Partitioning | None
    combine: Callable[[DataFrame], DataFrame]

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch's aggregated rows exactly once, and return them materialized."""
        *retained_segments, new_segment = get_active_segments(batch_id)
        to_compact = [
            name
            for name in get_active_segments(batch_id - 1)
            if name not in retained_segments
        ]
        segment_df = rows = materialize(rows) if to_compact else rows
        if to_compact:
            segment_df = self._combined(
                [*(self._segment(name).read() for name in to_compact), rows]
            )
        if self.partitioning:
            segment_df = cluster(segment_df, self.partitioning)
        self._segment(new_segment).replace(segment_df, self.partitioning)
        files.write_note(
            self.spark, f"{self.path}/_last_batch.json", {"batch_id": batch_id}
        )
        return rows if to_compact else self._segment(new_segment).read()

    def read(
        self, batch_id: int | None = None, selector: TableSelector = StoredTable.read
    ) -> DataFrame:
        """Read the table as of a batch (default: the latest). ``selector`` reads each segment."""
        if batch_id is None:
            batch_id = files.read_note(self.spark, f"{self.path}/_last_batch.json").get(
                "batch_id"
            )
        if batch_id is None:
            raise MissingTableError(
                f"No micro-batch has been completed at {self.path}."
            )
        return self._combined(
            [selector(self._segment(name)) for name in get_active_segments(batch_id)]
        )

    def read_for(self, days: DataFrame, batch_id: int) -> DataFrame:
        """Read the rows of a date-partitioned table that fall on ``days``.

        ``days`` is broadcast, so it must have at most one row per calendar day.
        """
        date_column = self.partitioning.source
        dates_df = F.broadcast(days.select(date_column))
        partitions = self._segment("first").partitions_of(days)
        return self.read(
            batch_id,
            lambda segment: segment.read(partitions).join(
                dates_df, date_column, "semi"
            ),
        )

    def _segment(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}")

    def _combined(self, dfs: Sequence[DataFrame]) -> DataFrame:
        return (
            dfs[0]
            if len(dfs) == 1
            else self.combine(reduce(DataFrame.unionByName, dfs))
        )


class KeyedTable:
    """An output table in which the latest batch to write a key determines its rows, if any."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.key = list(key)
        self._versions = PartialAggregateTable(spark, path, None, self._latest)

    def publish(self, keys: DataFrame, rows: DataFrame, batch_id: int) -> None:
        """Replace all rows matching ``keys`` with ``rows``; keys without new rows are deleted."""
        versions_df = rows.withColumn("_is_row", F.lit(True))
        if batch_id:
            versions_df = versions_df.unionByName(
                keys.select(*self.key), allowMissingColumns=True
            )
        versions_df = versions_df.withColumn(
            "_batch_id", F.lit(batch_id).cast("bigint")
        )
        self._versions.add(versions_df.hint("rebalance"), batch_id)

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return self._versions.read().filter("_is_row").drop("_is_row", "_batch_id")

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        updates_by_key = versions_df.filter("_batch_id > 0").groupBy(*self.key)
        latest_batch_df = updates_by_key.agg(F.max("_batch_id").alias("_last"))
        joined_df = lookup_join(versions_df, latest_batch_df, self.key, "left")
        return joined_df.filter("_batch_id = coalesce(_last, 0)").select(
            *versions_df.columns
        )
