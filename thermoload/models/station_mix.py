"""Monthly market temperature adjusted for bias from changes in the set of reporting stations.

A station's monthly mean is modelled as its market's level for that month plus a station offset,
fitted by least squares with a unit ridge penalty on the offsets. The offsets can be eliminated in
closed form, leaving one linear system per market with only the monthly levels as unknowns. Each
station contributes additively, so terms are pre-aggregated within tasks and then summed by Spark.
The size of the final system depends on the number of months, not the number of stations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.functions.markets import MARKETS, Market, market_code
from thermoload.operators.quality import STUDY_START
from thermoload.operators.regional import market_readings

TERMS = ("weight", "target", "stations", "total")
TERM_SCHEMA = "zone int, month int, other int, " + ", ".join(
    f"{name} double" for name in TERMS
)
LEVEL_SCHEMA = "zone int, month int, station_count bigint, raw_temp_f double, adjusted_temp_f double"


def _build_equation_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the non-zero matrix ``weight`` per month pair, with per-month sums on the diagonal."""
    for batch in batches:
        for zone, stations in batch.groupby("zone"):
            reported_months = np.concatenate(stations["months"].tolist())
            months, month_idx = np.unique(reported_months, return_inverse=True)
            station_idx = np.repeat(
                np.arange(len(stations)), stations["months"].map(len)
            )
            observed, temps = np.zeros((2, len(stations), len(months)))
            observed[station_idx, month_idx] = 1
            temps[station_idx, month_idx] = np.concatenate(stations["temps"].tolist())

            offset_weights = observed.T / (observed.sum(axis=1) + 1)
            matrix = np.diag(observed.sum(axis=0)) - offset_weights @ observed
            monthly_sums = {
                "target": temps.sum(axis=0) - offset_weights @ temps.sum(axis=1),
                "stations": observed.sum(axis=0),
                "total": temps.sum(axis=0),
            }
            i, j = matrix.nonzero()
            pairs = {
                "zone": zone,
                "month": months[i],
                "other": months[j],
                "weight": matrix[i, j],
            }
            diagonal = {name: sums[i] * (i == j) for name, sums in monthly_sums.items()}
            yield pd.DataFrame(pairs | diagonal)


def _solve_levels(terms: pd.DataFrame) -> pd.DataFrame:
    diagonal = terms[terms["month"] == terms["other"]].sort_values("month")
    months = diagonal["month"].to_numpy()
    matrix = np.zeros((len(months), len(months)))
    i = months.searchsorted(terms["month"])
    j = months.searchsorted(terms["other"])
    matrix[i, j] = terms["weight"]
    return diagonal[["zone", "month"]].assign(
        station_count=diagonal["stations"].astype("int64"),
        raw_temp_f=diagonal["total"] / diagonal["stations"],
        adjusted_temp_f=np.linalg.solve(matrix, diagonal["target"]),
    )


def mix_adjusted_temperatures(
    silver: DataFrame, since: dt.date = STUDY_START, markets: Sequence[Market] = MARKETS
) -> DataFrame:
    """Return each market's raw and mix-adjusted average of station monthly means, in Fahrenheit."""
    station_records = (
        market_readings(silver, since, markets)
        .groupBy(
            "zone", "station", F.expr("year(date) * 12 + month(date) - 1 AS month")
        )
        .agg(F.expr("avg(twentieths) * 9 / 100 + 32 AS temp_f"))
        .groupBy("zone", "station")
        .agg(F.collect_list(F.struct("month", "temp_f")).alias("record"))
        .selectExpr("zone", "record.month AS months", "record.temp_f AS temps")
    )
    levels = (
        station_records.mapInPandas(_build_equation_terms, TERM_SCHEMA)
        .groupBy("zone", "month", "other")
        .agg(*(F.sum(name).alias(name) for name in TERMS))
        .groupBy("zone")
        .applyInPandas(_solve_levels, LEVEL_SCHEMA)
    )
    return levels.select(
        market_code("zone", markets).alias("energy_region"),
        F.expr("make_date(int(month DIV 12), month % 12 + 1, 1) AS month_date"),
        "station_count",
        "raw_temp_f",
        "adjusted_temp_f",
    )
