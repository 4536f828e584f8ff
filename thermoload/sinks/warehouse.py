"""The bronze, silver and gold tables under one root folder, and their catalog entries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thermoload.functions.literals import quote_identifier, sql_string_literal
from thermoload.runtime import files
from thermoload.sinks.tables import (
    Partitioning,
    StoredTable,
    by_month,
    by_recent_year,
    by_year,
)

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")

# Supported partition layouts. A merge rewrites whole partitions, so fine-grained partitions suit
# large datasets; coarse ones give small datasets larger files.
LAYOUTS = {"recent-years": by_recent_year, "years": by_year, "months": by_month}
DEFAULT_LAYOUT = "recent-years"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, medallion layer, description and date column."""

    name: str
    layer: str
    comment: str
    date_column: str = "date"


class Warehouse:
    """Manages tables at ``root/<layer>/<name>`` and their reports at ``root/reports/<name>``.

    With a ``namespace``, tables are also registered as ``<namespace>_<layer>.<name>``. The folders
    are the source of truth: jobs read them directly, so no persistent catalog is required.

    ``layout`` is a key of ``LAYOUTS`` and applies to tables that are created or overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str | None = None,
        layout: str = DEFAULT_LAYOUT,
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.namespace = namespace
        self.layout = layout

    def partitioning(self, spec: TableSpec) -> Partitioning:
        """Return the partitioning for a table's date column under the warehouse's layout."""
        return LAYOUTS[self.layout](spec.date_column)

    def table(self, spec: TableSpec) -> StoredTable:
        """Return a handle to a table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.root}/{spec.layer}/{spec.name}")

    def report(self, name: str) -> StoredTable:
        """Return a handle to a report table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.root}/reports/{name}")

    def catalog_name(self, spec: TableSpec) -> str:
        """Return a table's quoted, qualified name for use in SQL."""
        return quote_identifier(f"{self.namespace}_{spec.layer}.{spec.name}")

    def replace(
        self, spec: TableSpec, rows: DataFrame, partitioning: Partitioning | None = None
    ) -> StoredTable:
        """Overwrite a table. If the write fails, the existing table and catalog entry are kept."""
        table = self.table(spec)
        self.record_load(spec, None)
        table.replace(rows, partitioning)
        if self.namespace:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_name(spec)}")
            self._register(spec, rows.schema)
        return table

    def replace_keys(
        self, spec: TableSpec, keys: DataFrame, rows: DataFrame
    ) -> StoredTable:
        """Run :meth:`StoredTable.replace_keys` and refresh the table in this session's catalog."""
        table = self.table(spec)
        table.replace_keys(keys, rows)
        if self.namespace and self.spark.catalog.tableExists(self.catalog_name(spec)):
            self.spark.catalog.refreshTable(self.catalog_name(spec))
        return table

    def _register(self, spec: TableSpec, schema: StructType) -> None:
        """Register a table, with its comment and quality tag, in its layer's namespace.

        The table is external and declares no partitions, so data added by later merges is visible.
        """
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(f'{self.namespace}_{spec.layer}')} "
            f"LOCATION {sql_string_literal(f'{self.root}/{spec.layer}')}"
        )
        self.spark.sql(
            f"CREATE TABLE {self.catalog_name(spec)} ({schema.toNullable().toDDL()}) USING parquet "
            f"LOCATION {sql_string_literal(self.table(spec).path)} COMMENT {sql_string_literal(spec.comment)} "
            f"TBLPROPERTIES ('quality' = {sql_string_literal(spec.layer)})"
        )

    def read_note(self, name: str) -> dict:
        """Read a warehouse metadata file, returning an empty dict if it doesn't exist."""
        return files.read_note(self.spark, f"{self.root}/_loads/{name}.json")

    def write_note(self, name: str, metadata: dict) -> None:
        """Create or overwrite a warehouse metadata file."""
        files.write_note(self.spark, f"{self.root}/_loads/{name}.json", metadata)

    def record_load(self, spec: TableSpec, load_id: str | None) -> None:
        """Record which load finished writing a table; ``None`` marks a write in progress."""
        self.write_note(spec.name, {"load_id": load_id})

    def completed_by(self, spec: TableSpec) -> str | None:
        """Return the ID of a table's last completed load, unless another has started since."""
        return self.read_note(spec.name).get("load_id")
