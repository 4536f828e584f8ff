"""Deterministic decimal rounding, with ties rounded away from zero (HALF_UP).

Floating-point sums depend on the order of their terms, so a mean that is exactly 20.25 could be
published as 20.2 by one run and 20.3 by the next. Two conventions prevent that:

* Weather is measured in integer tenths. Integers sum exactly in a double and a single division
  yields a tie only when the true quotient is one, so large aggregations need no decimal type.
* Demand can have any fractional part, so it is summed as a decimal wherever a result is rounded.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(col) if isinstance(col, str) else col


def to_tenths(col: Column | str) -> Column:
    """Scale a measurement with one decimal place to integer tenths."""
    return F.rint(as_column(col) * 10)


def round_quotient(quotient: Column) -> Column:
    """Round a quotient of integers to the nearest integer.

    Equivalent to ``round``, but avoids its per-value string and decimal conversions. Scaling by
    1 + epsilon moves only exact ties across a rounding boundary; adding 0 normalizes negative zero.
    """
    return F.rint(quotient * (1 + sys.float_info.epsilon)) + 0.0


def from_tenths(quotient: Column) -> Column:
    """Convert a quotient of integers in tenths to a value rounded to one decimal place."""
    return round_quotient(quotient) / 10


def from_hundredths(quotient: Column) -> Column:
    """Convert a quotient of integers in hundredths to a value rounded to two decimal places."""
    return round_quotient(quotient) / 100


def exact_mwh(demand: Column | str = "demand_mwh") -> Column:
    """Cast validated demand, which is below one million, to a decimal for exact arithmetic."""
    return as_column(demand).cast("decimal(24,18)")


def round_mwh(decimal_col: Column) -> Column:
    """Round a decimal result to the nearest integer.

    The cast drops the trailing digits of repeating fractions, so a sum of thirds that should equal
    a half is rounded as a tie.
    """
    return F.round(decimal_col.cast("decimal(32,18)")).cast("double")
