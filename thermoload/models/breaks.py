"""Detect and adjust artificial breakpoints in station records by iterative neighbor comparison.

Nearby stations share a weather signal, but not relocations or instrument changes. A station and its
neighbors are therefore fitted jointly, following Caussinus and Mestre (2004) and Picard et al. (2011):

    temperature = shared monthly signal + station seasonal cycle + station level shifts + noise

Each iteration estimates the shared signal from the currently adjusted records, then detects all
breakpoints in each record by optimal partitioning. Noise is estimated from month-to-month
differences, so other breakpoints don't inflate it. The breakpoint penalty starts high, which resolves
large shifts before they can leak into the neighbors. At the final penalty every iteration lowers the
cost of the fit, and the search stops once the cost no longer improves.

A single fit is too small to vectorize efficiently, so each task segments many stations in a batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import attrgetter

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.operators.joins import salted_join
from thermoload.operators.proximity import nearest_stations
from thermoload.runtime.scratch import materialize, materialize_with_size

# Median absolute difference between two normally distributed values, in standard deviations.
MEDIAN_DIFFERENCE = 0.954
MIN_NOISE_C = 0.05
SPIKE_DEVIATIONS = 5
# Costs are squared errors scaled by the noise variance, so smaller improvements are insignificant.
NEGLIGIBLE_GAIN = 1.0
PENALTY_DECAY = 5
# Prune a candidate segment start only if it is worse by more than floating-point error.
ROUNDING_MARGIN = 1e-5
RECORDS_PER_TASK = 10_000
SUBJECTS_PER_BATCH = 128
SUBJECTS_PER_TASK = 32 * SUBJECTS_PER_BATCH


@dataclass(frozen=True)
class BreakSearch:
    """Neighbor selection settings and breakpoint detection thresholds."""

    neighbors: int = 8
    max_km: float = 500
    min_neighbors: int = 3
    min_segment_months: int = 6
    min_shift_c: float = 0.3
    min_t_statistic: float = 5


def _build_comparison_pairs(
    records: DataFrame, positions: DataFrame, config: BreakSearch
) -> DataFrame:
    """Pair each ``subject`` with its nearest other stations, excluding records that are too short."""
    eligible = records.where(F.size("months") >= 2 * config.min_segment_months)
    stations = materialize(positions.join(eligible, "station", "left_semi"))
    subjects = stations.withColumnRenamed("station", "subject")
    nearest = nearest_stations(subjects, stations, config.neighbors + 1, config.max_km)
    return nearest.where("subject != station").select("subject", "station")


def _make_group_averager(
    weights: np.ndarray, groups: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps each value to its group's weighted mean within its record (row)."""
    bins = groups + (groups.max() + 1) * np.arange(len(weights))[:, None]
    bin_weights = np.bincount(bins.ravel(), weights.ravel())
    bin_weights[bin_weights == 0] = 1
    return lambda values: (
        np.bincount(bins.ravel(), (values * weights).ravel()) / bin_weights
    )[bins]


def _extend_ranges(
    low: np.ndarray,
    high: np.ndarray,
    record_idx: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
) -> None:
    """Extend each record's interval in place to cover its other intervals that overlap it."""
    overlapping = np.flatnonzero((lows < high[record_idx]) & (highs > low[record_idx]))
    np.minimum.at(low, record_idx[overlapping], lows[overlapping])
    np.maximum.at(high, record_idx[overlapping], highs[overlapping])


def _find_last_segment_starts(
    cum_sums: np.ndarray,
    cum_weights: np.ndarray,
    lengths: np.ndarray,
    penalties: np.ndarray,
    min_size: int,
) -> np.ndarray:
    """Return the start of the optimal partition's last segment, by prefix length (row) and record.

    Takes cumulative sums of weighted values and of weights. Uses functional pruning (Maidstone et
    al., 2017): a candidate start beats all later ones only at levels from ``low`` to ``high``, and
    is dominated by an earlier one from ``dominated_low`` to ``dominated_high``. Once no level
    remains it can never be optimal again. The search is therefore exact, but evaluates only a few
    candidates per month instead of all earlier months. Empty intervals have NaN bounds.
    """
    gains = np.zeros(cum_sums.shape)
    starts = np.zeros(cum_sums.shape, int)
    record_idx, candidates = np.zeros(0, int), list(np.zeros((8, 0)))
    all_idx = np.arange(len(lengths))
    unbounded = np.full((2, len(lengths)), [[-np.inf], [np.inf]])
    for end in range(min_size, lengths.max() + 1):
        split = end - min_size
        if split == 0 or split >= min_size:
            (
                _,
                prefix_sum,
                prefix_weight,
                gain,
                low,
                high,
                dominated_low,
                dominated_high,
            ) = candidates
            weight = cum_weights[split][record_idx] - prefix_weight
            level = (cum_sums[split][record_idx] - prefix_sum) / weight
            radius_sq = level**2 + (gain - gains[split][record_idx]) / weight
            margin = ROUNDING_MARGIN / weight
            radius = np.sqrt(radius_sq + margin)
            inner_radius = np.sqrt(radius_sq - margin)
            np.maximum(low, level - radius, out=low)
            np.minimum(high, level + radius, out=high)
            is_viable = (low <= high) & (
                (low <= dominated_low) | (high >= dominated_high)
            )
            viable = np.flatnonzero(is_viable & (lengths[record_idx] >= end))

            dominated = np.zeros((2, len(lengths)))
            if split:
                segment_weight = (
                    cum_weights[split] - cum_weights[starts[split], all_idx]
                )
                mean = (
                    cum_sums[split] - cum_sums[starts[split], all_idx]
                ) / segment_weight
                radius = np.sqrt(
                    np.maximum(penalties - ROUNDING_MARGIN, 0) / segment_weight
                )
                dominated[:] = mean - radius, mean + radius
                _extend_ranges(
                    *dominated, record_idx, level - inner_radius, level + inner_radius
                )
            active = np.flatnonzero(lengths >= end)
            added = (
                np.full_like(all_idx, split),
                cum_sums[split],
                cum_weights[split],
                gains[split],
                *unbounded,
                *dominated,
            )
            record_idx = np.concatenate([record_idx[viable], active])
            candidates = [
                np.concatenate([a[viable], b[active]])
                for a, b in zip(candidates, added)
            ]

        start, prefix_sum, prefix_weight, gain = candidates[:4]
        scores = np.square(cum_sums[end][record_idx] - prefix_sum)
        scores /= cum_weights[end][record_idx] + 1e-9 - prefix_weight
        scores += gain
        gains[end], starts[end] = -np.inf, end
        np.maximum.at(gains[end], record_idx, scores)
        best = np.flatnonzero(scores == gains[end][record_idx])
        np.minimum.at(starts[end], record_idx[best], start[best].astype(int))
        gains[end] -= penalties
    return starts


def _assign_segments(
    values: np.ndarray, weights: np.ndarray, penalties: np.ndarray, min_size: int
) -> np.ndarray:
    """Assign segment IDs to each record's months, minimizing error plus a per-segment penalty."""
    lengths = (weights > 0).sum(axis=1)
    valid_first = np.argsort(weights <= 0, kind="stable")
    record_idx = np.arange(len(values))
    cum_sums, cum_weights = np.zeros((2, values.shape[1] + 1, len(values)))
    for cumulative, terms in ((cum_sums, values * weights), (cum_weights, weights)):
        cumulative[1:] = np.take_along_axis(terms, valid_first, axis=1).cumsum(axis=1).T
    with np.errstate(invalid="ignore", divide="ignore"):
        starts = _find_last_segment_starts(
            cum_sums, cum_weights, lengths, penalties, max(min_size, 1)
        )

    break_flags = np.zeros(values.shape, int)
    start = starts[lengths, record_idx]
    while start.any():
        record_idx = record_idx[start > 0]
        start = start[start > 0]
        break_flags[record_idx, valid_first[record_idx, start - 1] + 1] = 1
        start = starts[start, record_idx]
    return break_flags.cumsum(axis=1)


def _nan_medians(values: np.ndarray) -> np.ndarray:
    """Return the medians along the last axis, ignoring NaNs."""
    ordered = np.sort(values.reshape(-1, values.shape[-1]))
    row_idx = np.arange(len(ordered))
    counts = (~np.isnan(ordered)).sum(axis=1)
    medians = (ordered[row_idx, (counts - 1) // 2] + ordered[row_idx, counts // 2]) / 2
    return medians.reshape(values.shape[:-1])


def _weights(temps: np.ndarray, seasons: np.ndarray) -> np.ndarray:
    """Return the inverse noise variance per record and month, or 0 for gaps and one-month spikes."""
    observed = ~np.isnan(temps)
    seasonal_mean = _make_group_averager(observed, seasons)
    anomalies = temps - seasonal_mean(np.where(observed, temps, 0))
    differences = temps - np.nansum(anomalies, axis=0) / observed.sum(axis=0)
    anomalies = differences - seasonal_mean(np.where(observed, differences, 0))
    n_years = np.array([np.bincount(seasons, mask) for mask in observed])[:, seasons]
    # Bessel's correction: subtracting a monthly mean estimated from few years shrinks the anomalies.
    anomalies = np.where(n_years > 1, anomalies, np.nan) * np.sqrt(
        n_years / np.maximum(n_years - 1, 1)
    )

    last_valid = np.maximum.accumulate(
        ~np.isnan(anomalies) * np.arange(len(seasons)), axis=1
    )
    abs_diffs = np.abs(
        anomalies[:, 1:] - np.take_along_axis(anomalies, last_valid[:, :-1], axis=1)
    )
    noise_std = np.maximum(_nan_medians(abs_diffs) / MEDIAN_DIFFERENCE, MIN_NOISE_C)[
        :, None
    ]
    padded = np.pad(anomalies, ((0, 0), (3, 3)), constant_values=np.nan)
    deviations = np.abs(
        anomalies - _nan_medians(sliding_window_view(padded, 7, axis=1))
    )
    return np.where(deviations <= SPIKE_DEVIATIONS * noise_std, 1 / noise_std**2, 0)


class _JointFit:
    """Joint fit of a subject station's record (first row) and its neighbors' records (other rows)."""

    def __init__(self, months: np.ndarray, temps: np.ndarray, final_penalty: float):
        seasons = months.astype(int) % 12
        self.months = months
        self.final_price = final_penalty
        self.values = np.where(np.isnan(temps), 0, temps)
        self.weights = _weights(temps, seasons)
        self.shares = self.weights / (self.weights.sum(axis=0) + 1e-9)
        self.by_season = _make_group_averager(self.weights, seasons)
        self.cycles = self.by_season(self.values)
        self.levels = self.unexplained = np.zeros(temps.shape)
        self.price = self.cost = np.inf

    def compare(self, segments: np.ndarray) -> bool:
        """Refit the shared signal, cycles and levels to ``segments``. Return False once converged."""
        segment_mean = _make_group_averager(self.weights, segments)
        cycles = self.cycles
        levels = segment_mean(self.unexplained)
        error = np.inf
        while True:
            residuals = self.values - (
                (self.values - cycles - levels) * self.shares
            ).sum(axis=0)
            cycles = self.by_season(residuals - levels)
            residuals -= cycles
            levels = segment_mean(residuals)
            errors = (self.weights * (residuals - levels) ** 2).sum(axis=1)
            if error - (error := errors.sum()) < NEGLIGIBLE_GAIN / 10:
                break
        self.cycles, self.levels, self.unexplained = cycles, levels, residuals
        if self.price == self.final_price:
            previous_cost, self.cost = (
                self.cost,
                error + self.price * segments[:, -1].sum(),
            )
            if previous_cost - self.cost < NEGLIGIBLE_GAIN:
                return False
        self.price = max(
            min(self.price, errors.max()) / PENALTY_DECAY, self.final_price
        )
        return True


def _fit_until_converged(fits: Iterable[_JointFit], min_size: int) -> None:
    """Iterate all fits to convergence, segmenting the unconverged ones in one batch per iteration."""
    active = [fit for fit in fits if fit.compare(np.zeros(fit.values.shape, int))]
    while active:
        record_counts, lengths = np.array([fit.values.shape for fit in active]).T
        slices = [
            np.s_[end - count : end, :length]
            for end, count, length in zip(
                record_counts.cumsum(), record_counts, lengths
            )
        ]
        values, weights = np.zeros((2, record_counts.sum(), lengths.max()))
        for fit, fit_slice in zip(active, slices):
            values[fit_slice], weights[fit_slice] = fit.unexplained, fit.weights
        penalties = np.repeat([fit.price for fit in active], record_counts)
        segments = _assign_segments(values, weights, penalties, min_size)
        active = [
            fit
            for fit, fit_slice in zip(active, slices)
            if fit.compare(segments[fit_slice])
        ]


def _merge_small_steps(
    levels: np.ndarray, weights: np.ndarray, min_shift: float
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent segments that differ by less than ``min_shift``; return starts and levels."""
    starts = np.flatnonzero(np.diff(levels, prepend=np.inf))
    while True:
        segment_sums, segment_weights = np.add.reduceat(
            [levels * weights, weights], starts, axis=1
        )
        means = segment_sums / (segment_weights + 1e-9)
        shifts = np.abs(np.diff(means))
        if not (shifts < min_shift).any():
            return starts, means
        starts = np.delete(starts, shifts.argmin() + 1)


def _align_records(records: Sequence[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Return the first record's non-missing months and all records' temperatures aligned to them."""
    subject, *neighbors = records
    months = subject.months[~np.isnan(subject.temps)]
    temps = [subject.temps[~np.isnan(subject.temps)]]
    for neighbor in neighbors:
        indices = np.searchsorted(neighbor.months[:-1], months)
        temps.append(
            np.where(
                neighbor.months[indices] == months, neighbor.temps[indices], np.nan
            )
        )
    return months, np.array(temps, float)


def _compute_adjustments(
    subjects: dict[str, tuple[np.ndarray, ...]], config: BreakSearch
) -> pd.DataFrame:
    """Compute each subject's monthly adjustments from the output of :func:`_align_records`."""
    fits, parts = {}, []
    for subject, (months, temps) in subjects.items():
        has_neighbors = (~np.isnan(temps)).sum(axis=0) > config.min_neighbors
        if has_neighbors.sum() >= 2 * max(config.min_segment_months, 1):
            overlap = months[has_neighbors], temps.compress(has_neighbors, axis=1)
            fits[subject] = _JointFit(*overlap, config.min_t_statistic**2)
    _fit_until_converged(fits.values(), config.min_segment_months)

    for subject, (months, temps) in subjects.items():
        segment = np.zeros(len(months), int)
        levels = np.zeros(1)
        if fit := fits.get(subject):
            starts, levels = _merge_small_steps(
                fit.levels[0], fit.weights[0], config.min_shift_c
            )
            segment = np.searchsorted(fit.months[starts[1:]], months, side="right")
        station = np.full(len(months), subject, object)
        is_break = np.diff(segment, prepend=0) > 0
        parts.append(
            (station, months, temps[0], levels[-1] - levels[segment], is_break)
        )
    names = ("station", "month", "avg_temp_c", "adjustment_c", "is_break")
    return pd.DataFrame(
        {name: np.concatenate(column) for name, column in zip(names, zip(*parts))}
    )


def adjust_breaks(
    months: DataFrame, positions: DataFrame, config: BreakSearch = BreakSearch()
) -> DataFrame:
    """Add ``adjustment_c`` to each station-month; ``is_break`` flags the first after a breakpoint.

    Expects one ``avg_temp_c`` per station and ``month_date``, and each station's position. Earlier
    segments are shifted to the level of the latest one. Stations with too few neighbors are left
    unadjusted. Each task fits a fixed-size batch of stations at a time, and record size is bounded
    by the number of months in the date range.
    """
    month_index = F.expr("year(month_date) * 12 + month(month_date) - 1 AS month")
    records, station_count = materialize_with_size(
        months.groupBy("station")
        .agg(
            F.sort_array(F.collect_list(F.struct(month_index, "avg_temp_c"))).alias(
                "record"
            )
        )
        .selectExpr("station", "record.month AS months", "record.avg_temp_c AS temps")
    )
    pairs = materialize(_build_comparison_pairs(records, positions, config))
    neighbor_records = salted_join(
        pairs, records, ["station"], rows_per_task=RECORDS_PER_TASK
    )

    def adjust_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(batch.itertuples() for batch in batches)
        groups = groupby(rows, attrgetter("subject"))
        subjects = ((subject, _align_records(list(group))) for subject, group in groups)
        while subject_batch := dict(islice(subjects, SUBJECTS_PER_BATCH)):
            yield _compute_adjustments(subject_batch, config)

    # Fitting is CPU-heavy for its data size, so set the partition count to prevent AQE coalescing.
    min_partitions = int(months.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(min_partitions, math.ceil(station_count / SUBJECTS_PER_TASK))
    schema = "station string, month int, avg_temp_c double, adjustment_c double, is_break boolean"
    return (
        neighbor_records.unionByName(records.withColumn("subject", F.col("station")))
        .repartition(num_partitions, "subject")
        .sortWithinPartitions("subject", F.expr("station != subject"), "station")
        .mapInPandas(adjust_partition, schema)
        .selectExpr(
            "station",
            "make_date(month DIV 12, month % 12 + 1, 1) AS month_date",
            "avg_temp_c",
            "round(adjustment_c, 2) AS adjustment_c",
            "round(avg_temp_c + adjustment_c, 2) AS adjusted_temp_c",
            "is_break",
        )
    )
