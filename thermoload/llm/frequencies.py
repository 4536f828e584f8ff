"""Top-k selection from a table of counts without a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_most_frequent(
    counts: DataFrame, limit: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count`` per group, adding the group ``total``.

    Tied rows are kept or dropped together. The threshold comes from a histogram of the counts, which
    has fewer than ``sqrt(2 n)`` rows for ``n`` occurrences. The caller must bound the number of groups.
    """
    count_desc_window = Window.partitionBy(*within).orderBy(F.desc("count"))
    thresholds = (
        counts.groupBy(*within, "count")
        .agg(F.count("*").alias("entries"))
        .withColumn("fits", F.sum("entries").over(count_desc_window) <= limit)
        .groupBy(*within)
        .agg(
            F.min(F.when(F.col("fits"), F.col("count"))).alias("least"),
            F.sum(F.col("count") * F.col("entries")).alias("total"),
        )
    )
    if within:
        with_thresholds = counts.join(F.broadcast(thresholds), list(within))
    else:
        with_thresholds = counts.withColumns(
            {name: F.lit(n) for name, n in thresholds.first().asDict().items()}
        )
    return with_thresholds.filter(F.col("count") >= F.col("least")).drop("least")
