"""Salting for hot keys: hashes with too many duplicate rows to fit in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoload.llm.corpus import unique_column_name
from thermoload.operators.joins import LookupTable
from thermoload.runtime.scratch import materialize


def salt_hot_keys(df: DataFrame, hot_keys: LookupTable) -> DataFrame:
    """Give each row with a hot key its own hash. ``hot_keys`` has the hashes as its only column.

    The new hash combines the original with the row's number within its key, so a key gets the same
    set of hashes however ``df`` is partitioned. Rows are numbered within each input partition and
    offset by the counts of the preceding partitions. All other rows keep their hashes.
    """
    if not hot_keys.size:
        return df
    (key_col,) = hot_keys.rows.columns
    partition_col, row_id_col, offset_col = (
        unique_column_name(df, name) for name in ("part", "serial", "before")
    )
    id_cols = {
        partition_col: F.spark_partition_id(),
        row_id_col: F.monotonically_increasing_id(),
    }
    # Materialize the nondeterministic partition and row ids, so a task retry can't change them.
    hot_df = materialize(hot_keys.join(df, [key_col], "left_semi").withColumns(id_cols))

    offset = F.sum("count").over(
        Window.partitionBy(key_col).orderBy(partition_col)
    ) - F.col("count")
    offsets_df = (
        hot_df.groupBy(key_col, partition_col)
        .count()
        .select(key_col, partition_col, offset.alias(offset_col))
    )
    salt = F.col(offset_col) + F.row_number().over(
        Window.partitionBy(key_col, partition_col).orderBy(row_id_col)
    )
    salted_df = hot_df.join(offsets_df, [key_col, partition_col]).withColumn(
        key_col, F.xxhash64(key_col, salt)
    )
    return hot_keys.join(df, [key_col], "left_anti").union(
        salted_df.drop(partition_col, row_id_col, offset_col)
    )
