"""Statistical aggregates that handle degenerate groups safely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either column is constant.

    The built-in ``corr`` raises a division error on a constant column in ANSI mode. Constant
    columns are detected with min and max, since a variance merged across tasks may not be exactly 0.
    """
    pair_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    both_vary = " AND ".join(
        f"min({col}) {pair_filter} < max({col}) {pair_filter}" for col in (x, y)
    )
    denominator = f"stddev_pop({x}) {pair_filter} * stddev_pop({y}) {pair_filter}"
    return F.expr(
        f"CASE WHEN {both_vary} THEN try_divide(covar_pop({x}, {y}), {denominator}) END"
    )


def nearest_rank_percentile(sorted_values: Column | str, percent: int) -> Column:
    """Return the nearest-rank percentile of a non-empty array sorted in ascending order."""
    return F.element_at(
        sorted_values, F.ceil(F.size(sorted_values) * percent / 100).cast("int")
    )
