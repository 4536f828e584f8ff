"""Electricity market definitions and expressions that map coordinates to markets.

The expressions read the ``latitude`` and ``longitude`` columns. No join is needed because there
are few enough bounding boxes to inline in the query plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoload.functions.literals import sql_string_literal

UNMAPPED = "OTHER"


@dataclass(frozen=True)
class Market:
    """A market code and its approximate bounding box, with inclusive bounds in degrees."""

    code: str
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# Ten large US markets. Their bounding boxes overlap, and the first match takes precedence.
MARKETS = (
    Market("PJM", 37, 42, -83, -74),
    Market("CISO", 32, 42, -125, -114),
    Market("ERCO", 26, 37, -107, -93),
    Market("MISO", 37, 49, -105, -82),
    Market("NYIS", 40.5, 45, -80, -71),
    Market("ISNE", 41, 48, -74, -66),
    Market("SWPP", 31, 41, -109, -94),
    Market("BPAT", 42, 49, -125, -110),
    Market("FPL", 24, 31, -88, -80),
    Market("TVA", 33, 37, -91, -81),
)


def market_codes(markets: Sequence[Market] = MARKETS) -> list[str]:
    """Return the market codes in order."""
    return [market.code for market in markets]


def _box_predicate(box: Market) -> str:
    return (
        f"latitude >= {box.lat_min}D AND latitude <= {box.lat_max}D "
        f"AND longitude >= {box.lon_min}D AND longitude <= {box.lon_max}D"
    )


def within_envelope(markets: Sequence[Market] = MARKETS) -> Column:
    """Check whether the point is inside the bounding box enclosing all markets.

    Unlike the market lookup, this predicate can be pushed down to skip Parquet data.
    """
    south = min(box.lat_min for box in markets)
    north = max(box.lat_max for box in markets)
    west = min(box.lon_min for box in markets)
    east = max(box.lon_max for box in markets)
    return F.expr(_box_predicate(Market("all", south, north, west, east)))


def market_index(markets: Sequence[Market] = MARKETS) -> Column:
    """Return the index of the first market that contains the point, or null.

    Large aggregations group by this small integer and look up the code afterwards.
    """
    branches = " ".join(
        f"WHEN {_box_predicate(box)} THEN {index}" for index, box in enumerate(markets)
    )
    return F.expr(f"CASE {branches} END")


def market_code(index: Column | str, markets: Sequence[Market] = MARKETS) -> Column:
    """Return the code for a :func:`market_index`, or 'OTHER' if the index is null."""
    codes = F.expr(
        f"array({', '.join(sql_string_literal(market.code) for market in markets)})"
    )
    return F.coalesce(F.get(codes, index), F.lit(UNMAPPED))


def energy_region(markets: Sequence[Market] = MARKETS) -> Column:
    """Return the code of the first market that contains the point, or 'OTHER'."""
    return market_code(market_index(markets), markets)


def market_boxes(markets: Sequence[Market] = MARKETS) -> Column:
    """Return all markets as an array of structs with ``position``, ``code`` and the four bounds."""
    boxes = ", ".join(
        f"struct({index} AS position, {sql_string_literal(box.code)} AS code, {box.lat_min}D AS lat_min, "
        f"{box.lat_max}D AS lat_max, {box.lon_min}D AS lon_min, {box.lon_max}D AS lon_max)"
        for index, box in enumerate(markets)
    )
    return F.expr(f"array({boxes})")
