"""Daily weather per region, and its join with demand: the main analytical table.

A plain ``count(DISTINCT station)`` per day would shuffle every observation, because a station
reports about once a day. Instead, a single pass builds two kinds of partial aggregates
(``tallies``), both of which are combined map-side before the shuffle:

* daily aggregates hold the sums, minimum and maximum for a zone and day;
* station aggregates hold a bitmask of the days a station reported in the zone, 64 days per row.

Partial aggregates from different subsets of the data can be merged, which the streaming jobs and
the restatement report rely on. A ``zone`` is a market index or a utility code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoload.functions.dates import day_bit, day_block, unpack_days
from thermoload.functions.evaluation import evaluate_once
from thermoload.functions.markets import (
    MARKETS,
    Market,
    market_code,
    market_codes,
    market_index,
    within_envelope,
)
from thermoload.functions.rounding import (
    exact_mwh,
    from_hundredths,
    from_tenths,
    to_tenths,
    round_mwh,
)
from thermoload.functions.temperature import (
    BASE_TEMP_C,
    cooling_twentieths,
    to_fahrenheit,
    heating_twentieths,
    to_twentieths,
)
from thermoload.operators.cleaning import temperature_readings
from thermoload.operators.joins import lookup_join
from thermoload.operators.quality import STUDY_START

MIN_STATIONS = 5
ZONE_KEY = ("zone",)
PARTIAL_AGGREGATE_KEY = ("of_day", "station", "own_day", "block")
PUBLISHED_MEASURES = (
    "station_count",
    "avg_temp_c",
    "min_temp_c",
    "max_temp_c",
    "avg_precipitation_mm",
    "heating_degree_days",
    "cooling_degree_days",
)


def dated_readings(
    silver: DataFrame, since: dt.date = STUDY_START, until: dt.date | None = None
) -> DataFrame:
    """Select readings from ``since`` to ``until`` with both temperatures, adding the epoch ``day``.

    Dates are packed into bitmasks downstream, so only these two bounds are pushed down to the scan.
    """
    readings = temperature_readings(silver).filter(F.col("date") >= since)
    if until is not None:
        readings = readings.filter(F.col("date") <= until)
    return readings.selectExpr(
        "station",
        "date",
        "unix_date(date) AS day",
        "latitude",
        "longitude",
        "temp_max_c",
        "temp_min_c",
        "precipitation_mm",
        "twentieths",
    )


def market_readings(
    silver: DataFrame,
    since: dt.date = STUDY_START,
    markets: Sequence[Market] = MARKETS,
    until: dt.date | None = None,
) -> DataFrame:
    """Return the :func:`dated_readings` inside a market, with the market index as ``zone``."""
    candidates = dated_readings(silver, since, until).filter(within_envelope(markets))
    return candidates.withColumn("zone", evaluate_once(market_index(markets))).filter(
        "zone IS NOT NULL"
    )


def daily_aggregates(
    bases_c: Sequence[float] = (BASE_TEMP_C,), where: str = "true"
) -> list[Column]:
    """Build count, sum, min and max expressions over the readings that match ``where``.

    Includes one ``heating_sum_<n>`` per base temperature.
    """
    measures = {
        "readings": "count(*)",
        "temp_sum": "sum(twentieths)",
        "min_temp_c": "min(temp_min_c)",
        "max_temp_c": "max(temp_max_c)",
        "precipitation_sum": "sum(rint(precipitation_mm * 10))",
        "precipitation_readings": "count(precipitation_mm)",
        **{
            f"heating_sum_{n}": f"sum(greatest({to_twentieths(base_c)} - twentieths, 0D))"
            for n, base_c in enumerate(bases_c)
        },
    }
    return [
        F.expr(f"{expr} FILTER (WHERE {where}) AS {name}")
        for name, expr in measures.items()
    ]


def merge_aggregates(partial_aggs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates by ``keys``. Other columns must be sums, min/max or a bitmask."""
    merge_funcs = {"min_temp_c": "min", "max_temp_c": "max", "mask": "bit_or"}
    measures = [name for name in partial_aggs.columns if name not in keys]
    return partial_aggs.groupBy(*keys).agg(
        *(
            F.expr(f"{merge_funcs.get(name, 'sum')}({name}) AS {name}")
            for name in measures
        )
    )


def pre_aggregate_readings(
    readings: DataFrame,
    bases_c: Sequence[float] = (BASE_TEMP_C,),
    keys: Sequence[str] = ZONE_KEY,
) -> DataFrame:
    """Compute daily and station partial aggregates per ``keys``; ``of_day`` flags the daily rows.

    The grouping column that doesn't apply is set to '' or 0, which Spark hashes faster than null.
    """
    exploded = readings.selectExpr("*", "explode(array(true, false)) AS of_day")
    station = F.expr("IF(of_day, '', station) AS station")
    day = F.expr("IF(of_day, day, 0) AS own_day")
    return exploded.groupBy(*keys, "of_day", station, day, day_block()).agg(
        F.bit_or(day_bit()).alias("mask"), *daily_aggregates(bases_c, where="of_day")
    )


def combine_tallies(tallies: DataFrame, keys: Sequence[str] = ZONE_KEY) -> DataFrame:
    """Merge partial aggregates computed over different subsets of the data."""
    return merge_aggregates(tallies, [*keys, *PARTIAL_AGGREGATE_KEY])


def _aggregate_daily_totals(
    tallies: DataFrame, keys: Sequence[str] = ZONE_KEY
) -> DataFrame:
    """Compute :func:`daily_aggregates` and exact distinct station counts per ``keys`` and date."""
    unpacked = unpack_days(tallies).withColumn(
        "station_count", F.expr("int(NOT of_day)")
    )
    totals = merge_aggregates(unpacked.drop(*PARTIAL_AGGREGATE_KEY), [*keys, "day"])
    return totals.withColumn("date", F.date_from_unix_date("day"))


def degree_days(
    base_c: float | str = BASE_TEMP_C, heating_col: str = "heating_sum_0"
) -> list[Column]:
    """Derive rounded heating and cooling degree days from :func:`daily_aggregates`.

    ``base_c`` may be a column name. Degree days are averaged over observations, so both can be
    positive on the same day. Cooling needs no separate aggregate: for every observation,
    cooling = heating + temperature - base.
    """
    cooling_sql = f"({heating_col} + temp_sum - readings * rint({base_c} * 20))"
    return [
        from_tenths(F.expr(f"{heating_col} / (2 * readings)")).alias(
            "heating_degree_days"
        ),
        from_tenths(F.expr(f"{cooling_sql} / (2 * readings)")).alias(
            "cooling_degree_days"
        ),
    ]


def zone_weather(
    tallies: DataFrame, base_c: float = BASE_TEMP_C, keys: Sequence[str] = ZONE_KEY
) -> DataFrame:
    """Compute the published daily measures per ``keys`` from partial aggregates for ``base_c``."""
    precipitation = F.expr("try_divide(precipitation_sum * 10, precipitation_readings)")
    return _aggregate_daily_totals(tallies, keys).select(
        "date",
        *keys,
        "station_count",
        from_tenths(F.expr("temp_sum / (2 * readings)")).alias("avg_temp_c"),
        "min_temp_c",
        "max_temp_c",
        from_hundredths(precipitation).alias("avg_precipitation_mm"),
        *degree_days(base_c),
    )


def with_market_codes(
    weather: DataFrame, markets: Sequence[Market] = MARKETS
) -> DataFrame:
    """Replace the market index in ``zone`` with the market code, as ``energy_region``."""
    with_codes = weather.withColumn("zone", market_code("zone", markets))
    return with_codes.withColumnRenamed("zone", "energy_region")


def regional_daily_weather(
    silver: DataFrame,
    since: dt.date = STUDY_START,
    markets: Sequence[Market] = MARKETS,
    base_c: float = BASE_TEMP_C,
    until: dt.date | None = None,
) -> DataFrame:
    """Compute station counts, temperatures, precipitation and degree days per market and date."""
    partial_aggs = pre_aggregate_readings(
        market_readings(silver, since, markets, until), [base_c]
    )
    return with_market_codes(zone_weather(partial_aggs, base_c), markets)


def degree_days_by_base(
    silver: DataFrame,
    bases_c: Sequence[float],
    since: dt.date = STUDY_START,
    markets: Sequence[Market] = MARKETS,
) -> DataFrame:
    """Compute degree days per market, date and ``base_c``, with all bases in a single pass."""
    daily = _aggregate_daily_totals(
        pre_aggregate_readings(market_readings(silver, since, markets), bases_c)
    )
    base_structs = ", ".join(
        f"struct({base_c} AS base_c, heating_sum_{n} AS heating_sum)"
        for n, base_c in enumerate(bases_c)
    )
    by_base = with_market_codes(daily, markets).selectExpr(
        "*", f"inline(array({base_structs}))"
    )
    return by_base.select(
        "date",
        "energy_region",
        "station_count",
        "base_c",
        *degree_days("base_c", "heating_sum"),
    )


def gridded_degree_days(
    silver: DataFrame,
    since: dt.date = STUDY_START,
    markets: Sequence[Market] = MARKETS,
    base_c: float = BASE_TEMP_C,
) -> DataFrame:
    """Compute daily market weather as an area-weighted mean of one-degree grid cells.

    This avoids bias toward cells with many stations, such as urban areas. Results are not rounded.
    """
    measures = {
        "avg_temp_c": F.col("twentieths"),
        "heating_degree_days": heating_twentieths("twentieths", base_c),
        "cooling_degree_days": cooling_twentieths("twentieths", base_c),
    }
    cells = (
        market_readings(silver, since, markets)
        .groupBy(
            "date", "zone", F.floor("latitude").alias("south"), F.floor("longitude")
        )
        .agg(*((F.avg(measure) / 20).alias(name) for name, measure in measures.items()))
        .withColumn("area", F.expr("cos(radians(south + 0.5D))"))
    )
    weighted_means = (
        F.expr(f"sum({name} * area) / sum(area) AS {name}") for name in measures
    )
    daily = cells.groupBy("date", "zone").agg(
        F.count("*").alias("cell_count"), *weighted_means
    )
    return with_market_codes(daily, markets)


def filter_market_demand(
    demand: DataFrame, markets: Sequence[Market] = MARKETS
) -> DataFrame:
    """Filter demand to ``markets``. Doing so before the join avoids parsing the utility rows."""
    return demand.filter(F.col("region_code").isin(market_codes(markets)))


def _filter_covered_days(weather: DataFrame, min_stations: int) -> DataFrame:
    covered_days = weather.filter(F.col("station_count") >= min_stations)
    return covered_days.withColumnRenamed("energy_region", "region")


def _demand_per_degree_day(degree_days_col: str) -> Column:
    """Compute demand per degree day in whole MWh, using decimals only near a rounding tie."""
    divisor = F.col(degree_days_col)
    quotient = F.try_divide("demand_mwh", divisor)
    exact = round_mwh(F.try_divide(exact_mwh(), divisor.cast("decimal(5,1)")))
    return F.when(F.abs(quotient - F.rint(quotient)) > 0.499, exact).otherwise(
        F.rint(quotient)
    )


def with_fahrenheit(weather: DataFrame) -> DataFrame:
    """Add ``avg_temp_f``, converted from the already rounded ``avg_temp_c``."""
    return weather.withColumn("avg_temp_f", to_fahrenheit(to_tenths("avg_temp_c")))


def join_weather_with_demand(
    weather: DataFrame,
    demand: DataFrame,
    min_stations: int = MIN_STATIONS,
    many_regions: bool = False,
) -> DataFrame:
    """Join demand to its region's weather, on days with at least ``min_stations`` stations.

    Duplicate and revised demand rows are all kept. The ratios are null when degree days are zero.

    Demand may be heavily skewed toward one region-day. Weather for a few markets is small enough
    for adaptive query execution to broadcast. With ``many_regions`` it grows with the data, so it
    is eagerly materialized and sized, and hot region-days are salted if it can't be broadcast.
    """
    daily = with_fahrenheit(_filter_covered_days(weather, min_stations))
    # Join on the epoch day: Spark won't split a skewed join that shares its partitioning with an
    # adjacent operator.
    daily = daily.withColumn("day", F.unix_date("date"))
    on = ["region", "day"]
    keyed_demand = demand.selectExpr(
        "region_code AS region", "unix_date(date) AS day", "demand_mwh"
    )
    joined = (
        lookup_join(keyed_demand, daily, on)
        if many_regions
        else daily.join(keyed_demand, on)
    )
    return joined.select(
        "date",
        "region",
        *PUBLISHED_MEASURES,
        "demand_mwh",
        "avg_temp_f",
        _demand_per_degree_day("heating_degree_days").alias("demand_per_hdd"),
        _demand_per_degree_day("cooling_degree_days").alias("demand_per_cdd"),
    )


def mean_daily_demand(demand: DataFrame) -> DataFrame:
    """Average demand per region and date. The result is independent of summation order."""
    min_mwh = F.min("demand_mwh")
    mean = F.when(min_mwh == F.max("demand_mwh"), min_mwh).otherwise(
        F.avg(exact_mwh()).cast("double")
    )
    return demand.groupBy("region_code", "date").agg(mean.alias("demand_mwh"))


def join_weather_with_daily_demand(
    weather: DataFrame, demand: DataFrame, min_stations: int = MIN_STATIONS
) -> DataFrame:
    """Return one row per region-day of :func:`join_weather_with_demand`, with its mean demand.

    Demand is averaged before the join, so each region has at most one row per calendar day. This
    makes it safe to sort a region or fit its model in a single task.
    """
    daily_demand = mean_daily_demand(demand).withColumnRenamed("region_code", "region")
    return _filter_covered_days(weather, min_stations).join(
        daily_demand, ["region", "date"]
    )
