"""Tune market bounding boxes by hill climbing.

Observations are pre-aggregated by day and grid cell. A candidate move shifts one edge and reassigns
some cells between markets. Its daily weather is derived by adding and subtracting those cells' sums
from the baseline, so one Spark job fits the degree-day model for all candidates. A move is accepted
only if it does not reduce the total number of mapped stations, any market's day count, or R squared
in either fold (even and odd weeks), which guards against overfitting. Every move raises a bounded
score by at least ``min_gain``, so the search is guaranteed to terminate.

Distinct station counts are also additive across cells, except for the few *roaming* stations that
report from several cells at about the same time. These are tracked individually, so the minimum
station count is enforced exactly.

Only the occupied cells and candidate scores are collected to the driver. Their size is bounded by
the grid and the number of moves, regardless of data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoload.functions.dates import pack_days, unpack_days
from thermoload.functions.geo import BOUND_COLUMNS, HAS_VALID_COORDINATES
from thermoload.functions.markets import (
    MARKETS,
    UNMAPPED,
    Market,
    energy_region,
    market_boxes,
    market_code,
    market_codes,
)
from thermoload.models.degree_day import explained_variance
from thermoload.operators import regional
from thermoload.runtime.scratch import materialize

GRID_DEGREES = 0.5
CELL_KEY = ("latitude", "longitude")
SUM_COLUMNS = ("readings", "temp_sum", "heating_sum_0", "station_count")
FOLDS = (0, 1)
NO_MOVE = NO_ZONE = -1


@dataclass(frozen=True)
class BoundarySearch:
    """Step sizes and acceptance threshold for the boundary search.

    Steps are multiples of the grid spacing, and positive steps enlarge a box. The gain is the
    increase in R squared plus ``coverage_weight`` times the fraction of all stations newly mapped.
    """

    steps_degrees: tuple[float, ...] = (-1.0, -0.5, 0.5, 1.0, 2.0)
    coverage_weight: float = 0.5
    min_gain: float = 0.0005

    def __post_init__(self) -> None:
        if self.min_gain <= 0:
            raise ValueError("A move must gain something, or the search wouldn't end.")


@dataclass(frozen=True)
class Move:
    """A replacement bounding box for the market at index ``position``."""

    position: int
    box: Market

    def applied_to(self, markets: Sequence[Market]) -> list[Market]:
        """Return a copy of ``markets`` with this move applied."""
        return [*markets[: self.position], self.box, *markets[self.position + 1 :]]


def _snap_to_grid() -> dict[str, Column]:
    """Snap coordinates to cell centers, except those on a grid line, as bounds are inclusive."""
    return {
        axis: F.expr(
            f"(floor({axis} / {GRID_DEGREES}D) + ceil({axis} / {GRID_DEGREES}D))"
        )
        * (GRID_DEGREES / 2)
        for axis in CELL_KEY
    }


def _summarize_cells(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``SUM_COLUMNS`` per cell and day, and the cells and days of roaming stations.

    Roaming stations are excluded from ``station_count``.
    """
    readings = (
        regional.dated_readings(silver)
        .where(HAS_VALID_COORDINATES)
        .withColumns(_snap_to_grid())
    )
    is_roaming = F.count("*").over(Window.partitionBy("station", "block")) > 1
    presence = materialize(
        pack_days(readings, "station", *CELL_KEY).withColumn("roams", is_roaming)
    )
    daily_sums = readings.groupBy(*CELL_KEY, "day").agg(*regional.daily_aggregates())
    stationary_days = unpack_days(presence.where("NOT roams")).withColumn(
        "station_count", F.lit(1)
    )
    partial_aggs = daily_sums.unionByName(
        stationary_days, allowMissingColumns=True
    ).select(*CELL_KEY, "day", *SUM_COLUMNS)
    cell_days = materialize(regional.merge_aggregates(partial_aggs, (*CELL_KEY, "day")))
    return cell_days, unpack_days(presence.where("roams"))


def _generate_candidate_moves(
    markets: Sequence[Market], config: BoundarySearch
) -> list[Move]:
    moves = []
    for position, market in enumerate(markets):
        for edge in BOUND_COLUMNS:
            direction = 1 if edge.endswith("max") else -1
            for step in config.steps_degrees:
                box = replace(
                    market, **{edge: getattr(market, edge) + direction * step}
                )
                if box.lat_min < box.lat_max and box.lon_min < box.lon_max:
                    moves.append(Move(position, box))
    return moves


def _assign_zones(cells: pd.DataFrame, markets: Sequence[Market]) -> np.ndarray:
    lat, lon = (cells[axis].to_numpy() for axis in CELL_KEY)
    market_masks = [
        (m.lat_min <= lat)
        & (lat <= m.lat_max)
        & (m.lon_min <= lon)
        & (lon <= m.lon_max)
        for m in markets
    ]
    return np.select(market_masks, range(len(markets)), NO_ZONE)


def _compute_cell_transfers(
    cells: pd.DataFrame, markets: Sequence[Market], moves: Sequence[Move]
) -> pd.DataFrame:
    """Return the cells that each move adds to (``sign`` 1) or removes from (-1) a ``zone``.

    ``NO_MOVE`` rows hold the baseline assignment of cells to zones.
    """
    old_zones = _assign_zones(cells, markets)
    frames = [cells.assign(move=NO_MOVE, zone=old_zones, sign=1)]
    for move_id, move in enumerate(moves):
        new_zones = _assign_zones(cells, move.applied_to(markets))
        changed = old_zones != new_zones
        for zones, sign in ((old_zones, -1), (new_zones, 1)):
            frames.append(
                cells[changed].assign(move=move_id, zone=zones[changed], sign=sign)
            )
    transfers = pd.concat(frames)
    return transfers[transfers["zone"] != NO_ZONE].reset_index(drop=True)


def _count_roaming_stations(
    roaming_days: DataFrame, transfers_df: DataFrame
) -> DataFrame:
    """Compute each roaming station's ``station_count`` delta per move, zone and day."""
    cell_deltas = (
        roaming_days.join(F.broadcast(transfers_df), list(CELL_KEY))
        .groupBy("move", "zone", "day", "station")
        .agg(F.sum("sign").alias("gained"))
    )
    is_baseline = F.col("move") == NO_MOVE
    station_day_window = Window.partitionBy("zone", "day", "station")
    baseline_cell_count = F.sum(F.when(is_baseline, F.col("gained")).otherwise(0)).over(
        station_day_window
    )
    return cell_deltas.withColumn(
        "before", F.when(is_baseline, 0).otherwise(baseline_cell_count)
    ).selectExpr(
        "move",
        "zone",
        "day",
        "int(before + gained > 0) - int(before > 0) AS station_count",
    )


def _fit_moves(
    transfers: pd.DataFrame,
    cell_days: DataFrame,
    roaming_days: DataFrame,
    demand: DataFrame,
    markets: Sequence[Market],
) -> pd.DataFrame:
    """Fit the model per move, affected zone and ``fold``, returning ``days`` and ``r_squared``."""
    transfers_df = cell_days.sparkSession.createDataFrame(
        pa.Table.from_pandas(transfers)
    )
    deltas = (
        cell_days.join(F.broadcast(transfers_df), list(CELL_KEY))
        .selectExpr(
            "move", "zone", "day", *(f"sign * {name} AS {name}" for name in SUM_COLUMNS)
        )
        .unionByName(
            _count_roaming_stations(roaming_days, transfers_df),
            allowMissingColumns=True,
        )
    )
    baseline_rows = deltas.where(F.col("move") == NO_MOVE).drop("move")
    baseline = regional.merge_aggregates(baseline_rows, ("zone", "day"))
    affected_zones = F.broadcast(transfers_df.select("move", "zone").distinct())
    partial_aggs = baseline.join(affected_zones, "zone").unionByName(
        deltas.where(F.col("move") != NO_MOVE)
    )
    weather = (
        regional.merge_aggregates(partial_aggs, ("move", "zone", "day"))
        .where("readings > 0")
        .select(
            "move",
            "zone",
            F.expr(f"pmod(day DIV 7, {len(FOLDS)}) AS fold"),
            F.date_from_unix_date("day").alias("date"),
            market_code(F.col("zone").cast("int"), markets).alias("energy_region"),
            "station_count",
            *regional.degree_days(),
        )
    )
    fits = explained_variance(
        regional.join_weather_with_daily_demand(weather, demand),
        ("move", "zone", "fold"),
    )
    return fits.toArrow().to_pandas()


def _score_safe_moves(transfers: pd.DataFrame, fits: pd.DataFrame) -> pd.DataFrame:
    """Score moves by worst-fold ``r_squared`` gain and net ``stations`` mapped.

    Moves that reduce either metric or any zone's day count are dropped.
    """
    affected_zones = transfers[["move", "zone"]].drop_duplicates()
    fit_keys = pd.concat(affected_zones.assign(fold=fold) for fold in FOLDS)
    baseline = fits[fits["move"] == NO_MOVE].drop(columns="move")
    after, before = (
        fit_keys.merge(metrics, how="left").fillna(0) for metrics in (fits, baseline)
    )
    deltas = after.assign(
        **{name: after[name] - before[name] for name in ("days", "r_squared")}
    )
    station_deltas = transfers["sign"] * transfers["stations"]
    scores = pd.DataFrame(
        {
            "r_squared": deltas.groupby(["move", "fold"])["r_squared"]
            .sum()
            .groupby("move")
            .min(),
            "days": deltas.groupby("move")["days"].min(),
            "stations": station_deltas.groupby(transfers["move"]).sum(),
        }
    )
    # Round so that floating-point error between equivalent fits doesn't reject a move.
    return scores[
        (scores.round(9) >= 0).all(axis="columns") & (scores.index != NO_MOVE)
    ]


def _boxes_overlap(a: Market, b: Market) -> bool:
    lat_disjoint = a.lat_max < b.lat_min or b.lat_max < a.lat_min
    return not (lat_disjoint or a.lon_max < b.lon_min or b.lon_max < a.lon_min)


def _select_independent_moves(
    ranked_moves: Sequence[tuple[Move, set[int]]],
) -> list[Move]:
    """Greedily select the best moves with disjoint zones and boxes, so their gains are additive."""
    selected, used_zones = [], set()
    for move, zones in ranked_moves:
        if used_zones.isdisjoint(zones) and not any(
            _boxes_overlap(move.box, other.box) for other in selected
        ):
            selected.append(move)
            used_zones |= zones
    return selected


def tune_markets(
    silver: DataFrame,
    station_locations: DataFrame,
    demand: DataFrame,
    markets: Sequence[Market] = MARKETS,
    config: BoundarySearch = BoundarySearch(),
) -> list[Market]:
    """Return markets with tuned bounding boxes, usable as any operator's ``markets`` argument."""
    edges = [getattr(market, edge) for market in markets for edge in BOUND_COLUMNS]
    if any(degrees % GRID_DEGREES for degrees in (*edges, *config.steps_degrees)):
        raise ValueError(
            f"Bounds and steps must be multiples of {GRID_DEGREES} degrees."
        )

    cell_days, roaming_days = _summarize_cells(silver)
    station_cells = station_locations.withColumns(_snap_to_grid())
    by_cell = station_cells.unionByName(
        cell_days.select(*CELL_KEY), allowMissingColumns=True
    ).groupBy(*CELL_KEY)
    cells = by_cell.agg(F.count("station").alias("stations")).toArrow().to_pandas()
    station_weight = config.coverage_weight / max(station_locations.count(), 1)

    markets = list(markets)
    while True:
        moves = _generate_candidate_moves(markets, config)
        transfers = _compute_cell_transfers(cells, markets, moves)
        fits = _fit_moves(transfers, cell_days, roaming_days, demand, markets)
        scores = _score_safe_moves(transfers, fits)
        gains = (scores["r_squared"] + station_weight * scores["stations"]).round(9)
        ranking = gains[gains >= config.min_gain].sort_values(
            ascending=False, kind="stable"
        )
        if ranking.empty:
            return markets
        zones_by_move = transfers.groupby("move")["zone"].agg(set)
        for move in _select_independent_moves(
            [(moves[move_id], zones_by_move[move_id]) for move_id in ranking.index]
        ):
            markets = move.applied_to(markets)


def compare_markets(
    silver: DataFrame,
    station_locations: DataFrame,
    demand: DataFrame,
    old_markets: Sequence[Market],
    new_markets: Sequence[Market],
) -> DataFrame:
    """Compare each market's old and new bounds, station count and R squared, including 'OTHER'.

    ``position`` records the order of the new boxes, so ``settings.markets_of`` can read them back.
    """
    spark = silver.sparkSession

    def summarize_markets(markets: Sequence[Market], prefix: str) -> DataFrame:
        boxes = spark.tvf.inline(market_boxes(markets)).selectExpr(
            "code AS region", *BOUND_COLUMNS
        )
        regions = boxes.unionByName(spark.sql(f"SELECT '{UNMAPPED}' AS region"), True)
        station_counts = station_locations.groupBy(
            energy_region(markets).alias("region")
        ).count()
        weather = regional.regional_daily_weather(silver, markets=markets)
        weather_demand = regional.join_weather_with_daily_demand(weather, demand)
        summary = (
            regions.join(station_counts, "region", "left")
            .join(explained_variance(weather_demand, ["region"]), "region", "left")
            .selectExpr(
                "region", *BOUND_COLUMNS, "coalesce(count, 0) AS stations", "r_squared"
            )
        )
        return summary.toDF(
            "region", *(f"{prefix}_{name}" for name in summary.columns[1:])
        )

    position = F.nullif(
        F.array_position(F.lit(market_codes(new_markets)), F.col("region")), F.lit(0)
    )
    comparison = summarize_markets(old_markets, "old").join(
        summarize_markets(new_markets, "new"), "region"
    )
    return comparison.withColumn("position", position)
