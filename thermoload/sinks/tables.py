"""Plain partitioned Parquet tables that support full overwrites and partition-level updates.

A full overwrite is staged next to the table, which stays readable until all new rows are written.

An update first stages the new contents of the affected partitions. Small partitions are then copied
in with dynamic partition overwrite; large ones are truncated and the staged files are moved in.
Partitions are swapped one by one, so an interruption can leave the table partially updated; the
next update first completes that work from the staged data. Concurrent writers are not supported.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermoload.operators.joins import LookupTable
from thermoload.operators.quality import STUDY_START
from thermoload.runtime import files
from thermoload.runtime.session import default_setting

# Metadata files in a table's folder. Parquet readers skip names that start with an underscore.
LAYOUT_FILE = "_layout.json"
STAGED_MARKER = "_change/staged.json"
PUBLISHED_MARKER = "_change/published.json"
PARTITIONS_MANIFEST = "_change/rows/_partitions.json"
EMPTIED_PARTITIONS_MANIFEST = "_change/rows/_emptied.json"
# Spark's success marker, and the option that disables it.
SUCCESS_FILE = "_SUCCESS"
SUCCESS_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# A task writes to this many partitions concurrently before it falls back to sorting its rows.
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32
# Every observation is stored twice, so use stronger compression than Spark's default.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
DEFAULT_CODEC = "zstd"
# Truncating a partition takes a separate job, so partitions below this size are cheaper to copy.
MIN_SHUFFLE_BYTES = 1024 * 1024


class MissingTableError(FileNotFoundError):
    """A table that an upstream job should have written is missing or incomplete."""


@dataclass(frozen=True)
class Partitioning:
    """A partition ``column``, derived by a SQL ``formula`` in which ``{0}`` stands for ``source``.

    The formula must return a non-null integer.
    """

    column: str
    source: str
    formula: str

    def place(self, rows: DataFrame) -> DataFrame:
        """Add the partition column."""
        return rows.withColumn(self.column, F.expr(self.formula.format(self.source)))


def by_month(date: str = "date") -> Partitioning:
    """Partition by month, e.g. ``part_month=202301``; null dates go to partition 0."""
    return Partitioning("part_month", date, "coalesce(year({0}) * 100 + month({0}), 0)")


def by_year(date: str = "date") -> Partitioning:
    """Partition by year, e.g. ``part_year=2023``; null dates go to partition 0."""
    return Partitioning("part_year", date, "coalesce(year({0}), 0)")


def by_recent_year(
    date: str = "date", first_year: int = STUDY_START.year
) -> Partitioning:
    """Like :func:`by_year`, but round the sparse years before ``first_year`` down to the decade."""
    formula = f"coalesce(year({{0}}) - IF(year({{0}}) < {first_year}, year({{0}}) % 10, 0), 0)"
    return Partitioning("part_year", date, formula)


def cluster(rows: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Rebalance rows by the partition column. Spark splits large partitions across tasks."""
    return (
        partitioning.place(rows)
        .hint("rebalance", partitioning.column)
        .drop(partitioning.column)
    )


def cluster_small_partitions(rows: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Like :func:`cluster`, but skip the shuffle for the ``MAX_OPEN_FILES`` largest partitions.

    Intended for rows that come straight from a scan. Scan tasks are large enough to fill a few
    files each, and a shuffle would use many times the table's disk space.
    """
    partitioned_df = partitioning.place(rows)
    counts_df = (
        partitioned_df.groupBy(partitioning.column).count().orderBy(F.desc("count"))
    )
    largest_partitions = [row[0] for row in counts_df.take(MAX_OPEN_FILES + 1)]
    if len(largest_partitions) <= MAX_OPEN_FILES:
        return rows
    is_large = F.col(partitioning.column).isin(largest_partitions[:MAX_OPEN_FILES])
    small_partitions_df = cluster(partitioned_df.filter(~is_large), partitioning)
    return (
        partitioned_df.filter(is_large)
        .drop(partitioning.column)
        .unionByName(small_partitions_df)
    )


def fits_open_file_limit(rows: DataFrame, partitioning: Partitioning) -> bool:
    """Return whether a task can keep one file open for each target partition of ``rows``."""
    return (
        partitioning.place(rows).select(partitioning.column).distinct().count()
        <= MAX_OPEN_FILES
    )


def _write_parquet(
    rows: DataFrame,
    partitioning: Partitioning | None,
    path: str,
    mode: str,
    **options: str,
) -> None:
    if partitioning is None:
        writer = rows.write
    else:
        writer = partitioning.place(rows).write.partitionBy(partitioning.column)
    writer = writer.option(
        "compression", rows.sparkSession.conf.get(CODEC_SETTING, DEFAULT_CODEC)
    )
    with default_setting(rows.sparkSession, MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES):
        writer.option("partitionOverwriteMode", "static").options(**options).parquet(
            path, mode
        )


class StoredTable:
    """A Parquet table stored in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._staging = f"{self.path}/_change/rows"

    def create(self, rows: DataFrame) -> None:
        """Create the table. If the path already exists, fail without modifying it."""
        self._write(rows, None, "errorifexists")

    def replace(
        self, rows: DataFrame, partitioning: Partitioning | None = None
    ) -> None:
        """Create or overwrite the table, including its schema and partitioning.

        ``rows`` may derive from the table itself. If they can't be written, the table is unchanged.
        """
        if not files.exists(self.spark, self.path):
            self._write(rows, partitioning, "overwrite")
            return
        parent_dir, _, name = files.qualify_path(self.spark, self.path).rpartition("/")
        staging_dir = f"{parent_dir}/_{name}_{uuid.uuid4().hex}"
        cleanup = files.create_temp_folder(self.spark, staging_dir)
        try:
            _write_parquet(rows, partitioning, f"{staging_dir}/rows", "errorifexists")
            self._write_note(LAYOUT_FILE, {})
            options = {SUCCESS_OPTION: "false"}
            _write_parquet(
                self._no_rows(rows.schema),
                partitioning,
                self.path,
                "overwrite",
                **options,
            )
            files.move_contents(self.spark, f"{staging_dir}/rows", self.path)
            self._write_layout(rows.schema, partitioning)
            self._write_note(SUCCESS_FILE, {})
        finally:
            cleanup()

    def append(self, rows: DataFrame, partitioning: Partitioning) -> None:
        """Append rows, creating the table if needed. An interruption can leave a partial append."""
        self._write(cluster(rows, partitioning), partitioning, "append")

    @property
    def partitioning(self) -> Partitioning | None:
        """The table's partitioning, or ``None`` if it is unpartitioned."""
        spec = self._layout()["partitioning"]
        return Partitioning(**spec) if spec else None

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, without the partition column."""
        if partitions is None:
            return self._read_published()
        return self._read_published(
            F.col(self.partitioning.column).isin(list(partitions))
        )

    def read_declared(self, schema: str, error_hint: str) -> DataFrame:
        """Read the table with a declared schema, adding ``error_hint`` to any missing-table error.

        Also accepts a Parquet folder written successfully by another Spark job.
        """
        if self._has(SUCCESS_FILE) and not self._has(LAYOUT_FILE):
            return self.spark.read.schema(schema).parquet(self.path)
        try:
            return self.read().to(StructType.fromDDL(schema))
        except MissingTableError as error:
            raise MissingTableError(f"{error} {error_hint}") from None

    def read_since(self, start_date: dt.date) -> DataFrame:
        """Read a date-partitioned table from ``start_date`` onward, pruning earlier partitions."""
        partitioning = self.partitioning
        start_partition = F.expr(partitioning.formula.format(f"DATE '{start_date}'"))
        rows = self._read_published(F.col(partitioning.column) >= start_partition)
        return rows.filter(f"{partitioning.source} >= DATE '{start_date}'")

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` map to."""
        return self.read(self.partitions_of(rows))

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Collect the distinct partition values of ``rows`` (at most one per calendar month)."""
        partitioning = self.partitioning
        if partitioning is None:
            raise ValueError(
                f"{self.path} has no partitions, so it can only be replaced whole."
            )
        partitions_df = partitioning.place(rows).select(partitioning.column).distinct()
        return sorted(row[0] for row in partitions_df.collect())

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete all existing rows that match ``keys``, then insert ``rows``.

        ``keys`` must cover ``rows`` and determine their partitions. The operation is idempotent.
        """
        partitioning = self.partitioning
        self.finish_pending_change()
        lookup = LookupTable.of(keys)
        partitions = self.partitions_of(lookup.rows)
        if not partitions:
            return
        candidates_df, unchanged_df = lookup.sift(self.read(partitions), keys.columns)
        if not lookup.is_small:
            # The anti join shuffles the retained rows, so recluster them with the new ones.
            retained_df = lookup.join(candidates_df, keys.columns, "left_anti")
            rows = retained_df.unionByName(rows, allowMissingColumns=True)
        merged_df = unchanged_df.unionByName(
            cluster(rows, partitioning), allowMissingColumns=True
        )
        self._rewrite(partitions, merged_df.select(*self._schema().names))

    def finish_pending_change(self) -> None:
        """Complete an update that was staged but not fully published."""
        if self._has_pending_change():
            self._publish(self._read_note(PARTITIONS_MANIFEST).get("partitions", []))
            self._write_note(PUBLISHED_MARKER, self._read_note(STAGED_MARKER))
            self._write_no_rows(self._staging)

    def _has_pending_change(self) -> bool:
        staged_marker = self._read_note(STAGED_MARKER)
        return bool(staged_marker) and staged_marker != self._read_note(
            PUBLISHED_MARKER
        )

    def _rewrite(self, partitions: Sequence[int], rows: DataFrame) -> None:
        _write_parquet(rows, self.partitioning, self._staging, "overwrite")
        self._write_note(PARTITIONS_MANIFEST, {"partitions": list(partitions)})
        self._write_note(STAGED_MARKER, {"id": uuid.uuid4().hex})
        self.finish_pending_change()

    def _publish(self, partitions: Sequence[int]) -> None:
        # Don't truncate again on retry: the table holds the only copy of any files already moved.
        if not self._read_note(EMPTIED_PARTITIONS_MANIFEST):
            self._write_note(
                EMPTIED_PARTITIONS_MANIFEST,
                {"folders": self._copy_or_empty(partitions)},
            )
        for folder in self._read_note(EMPTIED_PARTITIONS_MANIFEST)["folders"]:
            files.move_contents(
                self.spark, f"{self._staging}/{folder}", f"{self.path}/{folder}"
            )

    def _copy_or_empty(self, partitions: Sequence[int]) -> list[str]:
        """Publish small partitions, truncate the rest, and return the staged folders to move in."""
        partitioning = self.partitioning
        small_partitions, folders_to_move = [], []
        for value in partitions:
            folder = f"{partitioning.column}={value}"
            staged_bytes = files.size(self.spark, f"{self._staging}/{folder}")
            if 0 < staged_bytes < MIN_SHUFFLE_BYTES:
                small_partitions.append(value)
                continue
            if staged_bytes:
                folders_to_move.append(folder)
            if staged_bytes or self._has(folder):
                self._write_no_rows(f"{self.path}/{folder}")
        if small_partitions:
            staged_df = self._read(
                self._staging, F.col(partitioning.column).isin(small_partitions)
            )
            _write_parquet(
                staged_df,
                partitioning,
                self.path,
                "overwrite",
                partitionOverwriteMode="dynamic",
            )
        return folders_to_move

    def _write(
        self, rows: DataFrame, partitioning: Partitioning | None, mode: str
    ) -> None:
        _write_parquet(rows, partitioning, self.path, mode)
        self._write_layout(rows.schema, partitioning)

    def _write_layout(
        self, schema: StructType, partitioning: Partitioning | None
    ) -> None:
        """Mark the table as complete. The layout file also preserves an empty table's schema."""
        layout = {
            "schema": schema.jsonValue(),
            "partitioning": asdict(partitioning) if partitioning else None,
        }
        self._write_note(LAYOUT_FILE, layout)

    def _no_rows(self, schema: StructType) -> DataFrame:
        columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return self.spark.range(0).select(*columns)

    def _write_no_rows(self, path: str) -> None:
        self._no_rows(self._schema()).write.parquet(path, mode="overwrite")

    def _read_published(self, partition_filter: Column | str = "true") -> DataFrame:
        if self._has_pending_change():
            raise MissingTableError(
                f"A change of {self.path} is unfinished. Run its job again."
            )
        return self._read(self.path, partition_filter)

    def _read(self, path: str, partition_filter: Column | str = "true") -> DataFrame:
        schema = self._schema()
        partitioning = self.partitioning
        if partitioning is None:
            return self.spark.read.schema(schema).parquet(path)
        rows = self.spark.read.schema(
            schema.add(partitioning.column, "integer")
        ).parquet(path)
        return rows.filter(partition_filter).drop(partitioning.column)

    def _schema(self) -> StructType:
        return StructType.fromJson(self._layout()["schema"])

    def _layout(self) -> dict:
        layout = self._read_note(LAYOUT_FILE)
        if not layout:
            raise MissingTableError(
                f"There is no completely written table at {self.path}."
            )
        return layout

    def _has(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.path}/{name}")

    def _read_note(self, name: str) -> dict:
        return files.read_note(self.spark, f"{self.path}/{name}")

    def _write_note(self, name: str, metadata: dict) -> None:
        files.write_note(self.spark, f"{self.path}/{name}", metadata)
