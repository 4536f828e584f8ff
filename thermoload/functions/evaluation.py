"""Avoid repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter once per reference. A parser
    then runs several times per row, and a long ``CASE`` can push the generated method past the
    JVM's compilation size limit. A single-row generator blocks that pushdown, while filters on
    other columns are still pushed down to the scan.
    """
    return F.explode_outer(F.array(expression))
