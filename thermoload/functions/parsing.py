"""Strict parsers for the date and number strings returned by the demand API.

Spark's casts are too lenient: '2023' becomes a date, '2023005' the year 2023005 and '1d' a number.
Values are therefore validated against a regex first. Malformed input returns null and never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoload.functions.rounding import as_column

# Supported period formats. Year 0000 is rejected.
PERIOD_FORMATS = {
    "yyyy-MM-dd": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "yyyyMMdd": r"\A(?!0000)[0-9]{8}\z",
    "yyyyDDD": r"\A(?!0000)[0-9]{7}\z",
}
DECIMAL_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
DIGITS_PATTERN = r"\A[0-9]++\z"


def detect_period_format(period: Column | str) -> Column:
    """Return the name of the date format that a period matches, or null if none match."""
    period = as_column(period)
    matches = (
        F.when(period.rlike(pattern), name) for name, pattern in PERIOD_FORMATS.items()
    )
    return F.coalesce(*matches)


def parse_period(period: Column | str) -> Column:
    """Parse a period such as '2023-01-05', '20230105' or '2023005' (day of year) into a date."""
    period = as_column(period)
    year = F.substring(period, 1, 4)
    iso_string = F.concat_ws(
        "-", year, F.substring(period, 5, 2), F.substring(period, 7, 2)
    )
    ordinal_date = F.date_add(
        year.try_cast("date"), F.substring(period, 5, 3).try_cast("int") - 1
    )
    return (
        F.when(period.rlike(PERIOD_FORMATS["yyyy-MM-dd"]), period.try_cast("date"))
        .when(period.rlike(PERIOD_FORMATS["yyyyMMdd"]), iso_string.try_cast("date"))
        .when(
            period.rlike(PERIOD_FORMATS["yyyyDDD"])
            & (F.year(ordinal_date) == year.try_cast("int")),
            ordinal_date,
        )
    )


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal with optional sign, fraction, exponent and surrounding spaces."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_count(text: Column | str) -> Column:
    """Parse a digits-only string into a bigint count."""
    text = as_column(text)
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))
