"""Batch and streaming readers for the inputs.

A batch *source* is specified in one of three ways:

* a path: a Parquet file or folder;
* ``table:<name>``: a table in any catalog available to the session, such as a shared catalog;
* ``json:<folder>``, for demand pages only: API responses at ``<folder>/<region code>/*.json``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thermoload.runtime import files
from thermoload.sources import schemas
from thermoload.sources.pages import read_saved_responses

CATALOG_TABLE_PREFIX = "table:"
SAVED_RESPONSES_PREFIX = "json:"


def landed_path(data_dir: str, table: str) -> str:
    """Return the landing path of a table listed in ``schemas.LANDING_SCHEMAS``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def _read_with_schema(spark: SparkSession, source: str, schema: str) -> DataFrame:
    if source.startswith(CATALOG_TABLE_PREFIX):
        return spark.table(source.removeprefix(CATALOG_TABLE_PREFIX)).to(
            StructType.fromDDL(schema)
        )
    return spark.read.schema(schema).parquet(source)


def read_input(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a source using the declared schema of the given landing table."""
    if table == "demand_pages" and source.startswith(SAVED_RESPONSES_PREFIX):
        return read_saved_responses(spark, source.removeprefix(SAVED_RESPONSES_PREFIX))
    return _read_with_schema(spark, source, schemas.LANDING_SCHEMAS[table])


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a landing folder."""
    return read_input(spark, landed_path(data_dir, table), table)


def read_weather_source(spark: SparkSession, source: str) -> DataFrame:
    """Read the shared observations: declared columns first, then any added by the provider."""
    read_fn = (
        spark.table if source.startswith(CATALOG_TABLE_PREFIX) else spark.read.parquet
    )
    source_df = read_fn(source.removeprefix(CATALOG_TABLE_PREFIX))
    extra_ddl = source_df.drop(*schemas.WEATHER_COLUMNS).schema.toDDL()
    return _read_with_schema(
        spark,
        source,
        (
            f"{schemas.WEATHER_SCHEMA}, {extra_ddl}"
            if extra_ddl
            else schemas.WEATHER_SCHEMA
        ),
    )


def stream_input(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``path`` as a stream, optionally limiting the number of files per micro-batch."""
    reader = spark.readStream.schema(schemas.LANDING_SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source accepts only folders and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def stream_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a landing folder as a stream."""
    return stream_input(spark, landed_path(data_dir, table), table)
