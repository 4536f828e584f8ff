"""Date expressions and bitmask encoding for sets of days.

A ``day`` is the number of days since 1970-01-01. A ``block`` is a 64-day range and a ``mask`` has
one bit per day in it, so station coverage is shuffled as one row per block instead of per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SUNDAY, SATURDAY = 1, 7


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def weekend_flag(date: Column | str) -> Column:
    """Return 1 for Saturdays and Sundays, otherwise 0."""
    return F.dayofweek(date).isin(SUNDAY, SATURDAY).cast("int")


def month_start(date: Column | str = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def day_block() -> Column:
    """Return the 64-day block index for the ``day`` column."""
    return F.expr("shiftright(day, 6) AS block")


def day_bit() -> Column:
    """Return a bitmask with only the bit for the ``day`` column set."""
    return F.expr("shiftleft(1L, day & 63)")


def lowest_set_bit(mask: str) -> Column:
    """Isolate the lowest set bit (earliest day). Negation overflows only if that is bit 63."""
    return F.expr(f"coalesce({mask} & try_subtract(0L, {mask}), {mask})")


def pack_days(df: DataFrame, *keys: str) -> DataFrame:
    """Encode the distinct ``day`` values per key as ``block`` and ``mask`` columns."""
    return df.groupBy(*keys, day_block()).agg(F.bit_or(day_bit()).alias("mask"))


def unpack_days(packed_df: DataFrame) -> DataFrame:
    """Explode the bitmasks from :func:`pack_days` into one row per ``day``."""
    return (
        packed_df.selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("bit_get(mask, bit) = 1")
        .selectExpr("* EXCEPT (block, mask, bit)", "block * 64 + bit AS day")
    )
