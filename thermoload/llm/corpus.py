"""Helpers for reading document tables and joining results back to their rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.functions.evaluation import evaluate_once
from thermoload.operators.joins import LookupTable, name_besides, salted_join
from thermoload.sources.landing import landed_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies documents in intermediate tables, even with null or duplicate ids.
KEY = ("id", "text_hash")
MISSING_ID = 2**63 - 1
# Skew threshold: a key with more rows than this is salted across tasks when joining results.
COPIES_PER_TASK = 50_000

Columns = Mapping[str, Column]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus in ``data_dir``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return spark.read.parquet(landed_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items in ``data_dir``: ``item_id``, ``text``."""
    return spark.read.parquet(landed_path(data_dir, "benchmark"))


def sanitized_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced and nulls converted to empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("bigint")


def key_columns() -> dict[str, Column]:
    """Return the :data:`KEY` expressions. They are never null, and a missing id sorts last."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MISSING_ID))
    return dict(zip(KEY, (doc_id, F.xxhash64(F.coalesce("text", F.lit(""))))))


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the sanitized ``text`` and the :data:`KEY` columns."""
    return docs_df.select(sanitized_text(), *key_columns().values()).toDF("text", *KEY)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``rows``."""
    return name_besides(name, rows)


def fields(**columns: Column) -> Column:
    """Build a struct from the given columns, using the keywords as field names."""
    return F.struct(*(column.alias(name) for name, column in columns.items()))


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it once even with downstream filters."""
    name = unique_column_name(rows, "fields")
    struct_df = rows.withColumn(name, evaluate_once(struct))
    field_cols = {
        field: F.col(name)[field] for field in struct_df.schema[name].dataType.names
    }
    return struct_df.withColumns(field_cols).drop(name)


def _has_skewed_key(rows: DataFrame, ids: Column) -> bool:
    """Check whether any :data:`KEY` could overload a task. Scans only the ids, not the texts."""
    return (
        not rows.groupBy(ids).count().filter(F.col("count") > COPIES_PER_TASK).isEmpty()
    )


def join_texts(texts_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Join :func:`select_keyed_texts` output to ``selected_df``, salting skewed keys."""
    if _has_skewed_key(texts_df, F.col("id")):
        return salted_join(texts_df, selected_df, KEY, rows_per_task=COPIES_PER_TASK)
    return texts_df.join(selected_df, list(KEY))


def _join_results(
    docs_df: DataFrame, results_df: DataFrame, on: Columns, how: str, shuffled: bool
) -> tuple[DataFrame, dict[str, str]]:
    """Join using temporary column names. Keys are computed first to avoid shuffling unused text."""
    aliases = {name: unique_column_name(docs_df, name) for name in results_df.columns}
    join_keys = {aliases[name]: expr for name, expr in on.items()}
    keyed_df = docs_df.withColumns(join_keys)
    renamed_df = results_df.toDF(*aliases.values())
    if shuffled and _has_skewed_key(docs_df, on["id"]):
        return (
            salted_join(keyed_df, renamed_df, list(join_keys), how, COPIES_PER_TASK),
            aliases,
        )
    return keyed_df.join(renamed_df, list(join_keys), how), aliases


def _filter_by_keys(docs_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    lookup = LookupTable.of(keys_df.select(*KEY))
    lookup_df = F.broadcast(lookup.rows) if lookup.is_small else lookup.rows
    joined_df, aliases = _join_results(
        docs_df, lookup_df, key_columns(), how, shuffled=not lookup.is_small
    )
    return joined_df.drop(*aliases.values())


def attach_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    derive: Callable[[Columns], Column] | None = None,
    on: Columns | None = None,
) -> DataFrame:
    """Left join ``docs_df`` to ``results_df``, which must have at most one row per key.

    The join key is :data:`KEY`, and skewed keys are salted. For a broadcast ``results_df``, ``on``
    can map other key columns to expressions over ``docs_df``. ``derive`` receives the non-key result
    columns (null for unmatched rows) and returns a struct of the columns to add. If it is omitted,
    the result columns are added unchanged.
    """
    shuffled, on = on is None, on or key_columns()
    joined_df, aliases = _join_results(docs_df, results_df, on, "left", shuffled)
    result_cols = {name: F.col(aliases[name]) for name in aliases if name not in on}
    enriched_df = (
        expand_struct(joined_df, derive(result_cols))
        if derive
        else joined_df.withColumns(result_cols)
    )
    return enriched_df.drop(*aliases.values())


def only(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows of ``docs_df`` whose :data:`KEY` is in ``keys_df`` (left semi join)."""
    return _filter_by_keys(docs_df, keys_df, "left_semi")


def exclude_keys(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop the rows of ``docs_df`` whose :data:`KEY` is in ``keys_df`` (left anti join)."""
    return _filter_by_keys(docs_df, keys_df, "left_anti")
