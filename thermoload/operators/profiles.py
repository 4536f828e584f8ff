"""Single-pass profiles of the full dataset, with shuffle size independent of the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoload.functions.markets import MARKETS, Market, market_code, market_index
from thermoload.operators.cleaning import temperature_readings
from thermoload.sources.schemas import WEATHER_MEASURES

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
# The approximate median's relative rank error is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000


def station_coverage(
    silver: DataFrame, markets: Sequence[Market] = MARKETS
) -> DataFrame:
    """Count observations and approximate distinct stations per market and year.

    A null grouping column marks a total. Totals merge the groups' HyperLogLog sketches, so
    stations aren't double-counted.
    """
    sketches = (
        silver.groupBy(
            market_index(markets).alias("zone"), F.year("date").alias("year")
        )
        .agg(
            F.count("*").alias("observations"),
            F.hll_sketch_agg(F.xxhash64("station"), SKETCH_BITS).alias("stations"),
        )
        .withColumn("energy_region", market_code("zone", markets))
    )
    return sketches.cube("energy_region", "year").agg(
        F.sum("observations").alias("observations"),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("approx_stations"),
    )


def design_temperatures(
    silver: DataFrame, markets: Sequence[Market] = MARKETS
) -> DataFrame:
    """Compute the p1 minimum, p50 mean and p99 maximum temperature per market and calendar month.

    Validated temperatures have fewer than 3,000 distinct values, so a histogram is smaller and
    cheaper than a quantile sketch and gives exact nearest-rank percentiles.
    """
    quantiles = {
        "p01_temp_min_c": (1, "temp_min_c"),
        "p50_temp_avg_c": (50, "twentieths / 20"),
        "p99_temp_max_c": (99, "temp_max_c"),
    }
    quantile_structs = ", ".join(
        f"struct({p} AS percent, {value} AS value)" for p, value in quantiles.values()
    )
    histogram = (
        temperature_readings(silver)
        .withColumns({"zone": market_index(markets), "month": F.month("date")})
        .selectExpr("zone", "month", f"inline(array({quantile_structs}))")
        .groupBy("zone", "month", "percent", "value")
        .count()
    )
    quantile_window = Window.partitionBy("zone", "month", "percent")
    return (
        histogram.withColumn(
            "rank", F.sum("count").over(quantile_window.orderBy("value"))
        )
        .withColumn("observations", F.sum("count").over(quantile_window))
        .filter("rank * 100 >= observations * percent")
        .groupBy(
            market_code("zone", markets).alias("energy_region"), "month", "observations"
        )
        .agg(
            *(
                F.expr(f"min(value) FILTER (WHERE percent = {percent}) AS {name}")
                for name, (percent, _) in quantiles.items()
            )
        )
    )


def profile_source(weather: DataFrame) -> DataFrame:
    """Profile each raw measure by year: counts, min/max, approximate distinct count and median."""
    profiles = [
        F.expr(
            f"struct('{measure}' AS measure, count({measure}) AS value_count, "
            f"count(*) - count({measure}) AS null_count, "
            f"min({measure}) AS min_value, max({measure}) AS max_value, "
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64({measure}), {SKETCH_BITS}) "
            f"FILTER (WHERE {measure} IS NOT NULL)) AS approx_distinct, "
            f"percentile_approx({measure}, 0.5, {MEDIAN_ACCURACY}) AS approx_median)"
        )
        for measure in WEATHER_MEASURES
    ]
    by_year = weather.groupBy(F.year("date").alias("year")).agg(
        F.array(*profiles).alias("profiles")
    )
    return by_year.select("year", F.inline("profiles"))
