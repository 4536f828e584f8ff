"""Mix sources to target weights using weighted sampling without replacement.

Based on Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (IPL 2006). Each
source first contributes as many full epochs as fit its target. To fill the remainder, each document
gets an exponentially distributed sampling key divided by its quality, and documents are selected in
key order until their cumulative size is closest to the remaining budget.

To avoid sorting a whole source in one task, keys are bucketed into ordered ranges. Per-range totals
identify the range where the budget runs out, and only that range is sorted. The result is one key
cutoff per source, so the documents themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from thermoload.llm.corpus import (
    Columns,
    attach_results,
    fields,
    key_columns,
    get_shuffle_partitions,
    unique_column_name,
    sanitized_text,
    word_count,
)
from thermoload.runtime.scratch import materialize

# Sources are configuration, with one weight each. Exceeding this limit raises an error rather than
# dropping sources.
MAX_SOURCES = 200_000
# Null and invalid quality scores are set to the minimum so that every target can still be met.
QUALITY_RANGE = (1e-9, 1e9)

Source = str | None


def _collect_source_rows(df: DataFrame) -> list[Row]:
    rows = df.orderBy("source").limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them first."
        )
    return rows


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float]
) -> dict[Source, float]:
    """Assign weights by cycling ``pattern`` over the sources, sorted by code point, nulls last."""
    sources = [
        row.source for row in _collect_source_rows(docs.select("source").distinct())
    ]
    return dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle(pattern))
    )


def prose_ratio() -> Column:
    """Score quality as the fraction of text that isn't uppercase, digits, marks or symbols."""
    text = sanitized_text()
    return 1 - F.try_divide(
        F.regexp_count(text, F.lit(r"[^a-z\s\p{Ll}\p{Lo}]")), F.length(text)
    )


def allocate_source_budgets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: int,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Split the budget by weight, capping sources at ``max_epochs`` and reallocating the excess."""
    active_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for name in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        targets[name] = min(
            remaining_budget * active_weights[name] / remaining_weight,
            Fraction(max_epochs * sizes[name]),
        )
        remaining_budget = remaining_budget - targets[name]
        remaining_weight = remaining_weight - active_weights[name]
    return targets


def _log_sampling_key(quality: Column, seed: int) -> Column:
    """Return ``log(x / quality)``, where ``x`` is a deterministic exponential variate."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key_columns().values()), 12
    )
    min_quality, max_quality = map(F.lit, QUALITY_RANGE)
    clamped_quality = F.least(
        F.greatest(F.nanvl(quality.cast("double"), min_quality), min_quality),
        max_quality,
    )
    return F.log(-F.log((hash_bits + 0.5) / 2**52) / clamped_quality)


def _cumulative_size_before(order_col: str) -> Column:
    return F.sum("size").over(Window.partitionBy("source").orderBy(order_col)) - F.col(
        "size"
    )


def _compute_key_cutoffs(
    sampling_keys: DataFrame, plan: DataFrame, ranges_per_unit: int
) -> DataFrame:
    """Return the inclusive sampling key cutoff for each source with a nonzero ``remainder``."""
    bucketed = sampling_keys.withColumn("range", F.ceil(F.col("key") * ranges_per_unit))
    cutoff_ranges = (
        bucketed.groupBy("source", "range")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", _cumulative_size_before("range"))
        .join(F.broadcast(plan), "source")
        .filter("before < remainder AND remainder <= before + size")
        .selectExpr("source", "range", "remainder - before AS room")
    )
    fits_budget = F.col("before") + F.col("size") / 2 <= F.col("room")
    range_lower_bound = (F.col("range") - 1) / ranges_per_unit
    return (
        bucketed.join(F.broadcast(cutoff_ranges), ["source", "range"])
        .groupBy("source", "range", "room", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", _cumulative_size_before("key"))
        .groupBy("source")
        .agg(
            F.max(F.when(fits_budget, F.col("key")).otherwise(range_lower_bound)).alias(
                "cut"
            )
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float],
    budget: int | None = None,
    max_epochs: int = 3,
    quality: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add a ``copies`` column with the number of times each document appears in the mix.

    Also adds the document's ``size`` and its source's ``source_size`` and ``target``. Sizes are
    word counts unless ``size`` provides token counts. ``budget`` defaults to the corpus size and
    ``quality`` to :func:`prose_ratio`. Each source is within half a document of its target.
    Results are deterministic regardless of input partitioning.

    Null is treated as a regular source, and sources without a weight are not sampled. Null and
    empty texts have size 0 and no copies. Documents with null, zero or negative quality are sampled
    last. Rows with the same id and text share a sampling key and count as one large document. Other
    columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    size = word_count() if size is None else F.greatest(size.cast("bigint"), F.lit(0))
    sampling_key = _log_sampling_key(
        prose_ratio() if quality is None else quality, seed
    )
    # Wrap the source in an array to make the join key null-safe.
    source_key = F.array(F.col("source").cast("string"))
    sampling_keys = materialize(
        docs.select(source_key, sampling_key, size).toDF("source", "key", "size")
    )

    sizes = {
        row[0][0]: row[1]
        for row in _collect_source_rows(sampling_keys.groupBy("source").sum("size"))
    }
    budget = sum(sizes.values()) if budget is None else budget
    targets = allocate_source_budgets(sizes, weights, budget, max_epochs)
    epoch_splits = [divmod(targets[name], total or 1) for name, total in sizes.items()]
    columns = {
        "source": pa.array([[name] for name in sizes], pa.list_(pa.string())),
        "source_size": pa.array(sizes.values(), pa.int64()),
        "target": pa.array([float(targets[name]) for name in sizes], pa.float64()),
        "epochs": pa.array([epochs for epochs, _ in epoch_splits], pa.int32()),
        "remainder": pa.array(
            [float(remainder) for _, remainder in epoch_splits], pa.float64()
        ),
    }
    plan = docs.sparkSession.createDataFrame(pa.table(columns))

    # The log-exponential density is at most 1/e regardless of quality, so each range holds less
    # than one task's share of its source. A power of two keeps the range boundaries exact.
    ranges_per_unit = 1 << get_shuffle_partitions(docs).bit_length()
    plan_with_cutoffs = materialize(
        plan.join(
            _compute_key_cutoffs(sampling_keys, plan, ranges_per_unit), "source", "left"
        )
    )

    def build_result(source_plan: Columns) -> Column:
        extra_copy = F.coalesce(sampling_key <= source_plan["cut"], F.lit(False)).cast(
            "int"
        )
        totals = {name: source_plan[name] for name in ("source_size", "target")}
        return fields(size=size, **totals, copies=source_plan["epochs"] + extra_copy)

    planned = attach_results(
        docs, F.broadcast(plan_with_cutoffs), build_result, on={"source": source_key}
    )
    return planned.withColumn(
        "copies", F.when(F.col("size") > 0, F.col("copies")).otherwise(0)
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    epoch_column: str | None = None,
    **options,
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, as many times as :func:`plan_mix` specifies.

    If set, ``epoch_column`` names an extra column holding the zero-based index of each copy.
    """
    row_col = unique_column_name(docs, "row")
    planned = plan_mix(docs.withColumn(row_col, F.struct("*")), weights, **options)
    exploded = planned.select(
        row_col, F.posexplode(F.array_repeat(F.lit(0), F.col("copies")))
    )
    if epoch_column:
        exploded = exploded.withColumn(
            row_col, F.col(row_col).withField(f"`{epoch_column}`", F.col("pos"))
        )
    return exploded.select(f"{row_col}.*")
