"""Daily mean temperature, degree days, Fahrenheit conversion and temperature categories.

The mean of a day's maximum and minimum is an integer number of twentieths of a degree Celsius. It
is kept in that unit so that sums and comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoload.functions.rounding import as_column, from_tenths

BASE_TEMP_C = 18
EXTREME_COLD_F = 20
EXTREME_HEAT_F = 95

EXTREME_COLD = "Extreme Cold"
EXTREME_HEAT = "Extreme Heat"


def mean_twentieths() -> Column:
    """Average ``temp_max_c`` and ``temp_min_c`` in twentieths; null if either is null."""
    return F.expr("rint(temp_max_c * 10) + rint(temp_min_c * 10)")


def to_twentieths(temp_c: float) -> int:
    """Convert a Celsius temperature to the scale of :func:`mean_twentieths`."""
    return round(temp_c * 20)


def heating_twentieths(mean: Column | str, base_c: float = BASE_TEMP_C) -> Column:
    """Return heating degree days in twentieths: ``max(base - mean, 0)``, both on that scale."""
    return F.greatest(to_twentieths(base_c) - as_column(mean), F.lit(0.0))


def cooling_twentieths(mean: Column | str, base_c: float = BASE_TEMP_C) -> Column:
    """Return cooling degree days in twentieths: ``max(mean - base, 0)``, both on that scale."""
    return F.greatest(as_column(mean) - to_twentieths(base_c), F.lit(0.0))


def to_fahrenheit(celsius_tenths: Column) -> Column:
    """Convert whole or half tenths of a degree Celsius to Fahrenheit, to one decimal place."""
    return from_tenths((celsius_tenths * 9 + 1600) / 5)


def extreme_category(
    temp_f: Column | str, cold_f: float = EXTREME_COLD_F, heat_f: float = EXTREME_HEAT_F
) -> Column:
    """Label extreme cold or heat using exclusive thresholds; chain ``otherwise`` for a default."""
    temp_f = as_column(temp_f)
    return F.when(temp_f < cold_f, EXTREME_COLD).when(temp_f > heat_f, EXTREME_HEAT)
