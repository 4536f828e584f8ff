"""Test iterative and ML models for optimality, recovery of injected effects and holdout accuracy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.comparison import assert_same_rows
from tests.rows import day, observation
from thermoload.functions.markets import Market
from thermoload.jobs.training import train_forecaster
from thermoload.models import boundaries, breaks, climate_zones, smoothing, solvers
from thermoload.operators import stations
from thermoload.plans import layers
from thermoload.plans.registry import all_queries
from thermoload.runtime.scratch import materialize

QUERIES = all_queries()


def test_smoothing_breaks_ties_by_smallest_weight(spark):
    records = [
        (region, day(2 * n), 5.0)
        for region, days in (("A", 30), ("B", 29))
        for n in range(days)
    ]
    daily_df = rows.table(
        spark, "region_code string, date date, demand_mwh double", records
    )
    assert rows.collect_tuples(smoothing.smoothed_forecasts(daily_df)) == [
        ("A", 30, day(58), 0.1, 0.0, 5.0)
    ]


def minimize_huber_loss(features, targets, threshold):
    """Return the minimum mean Huber loss using modified residuals, slower than the library solver."""
    pseudoinverse = np.linalg.pinv(features)
    coefs = pseudoinverse @ targets
    for _ in range(20_000):
        coefs += pseudoinverse @ (targets - features @ coefs).clip(
            -threshold, threshold
        )
    return solvers.huber_losses(targets - features @ coefs, threshold).mean()


def test_huber_fit_is_robust_to_outliers_and_collinear_features():
    heating = np.arange(200.0) % 17
    features = np.column_stack([np.ones(200), heating, heating, np.zeros(200)])
    demand = np.where(np.arange(200) % 25 == 0, 999_999, 1000 + 30 * heating)
    assert features @ solvers.fit_huber(features, demand, 20) == pytest.approx(
        1000 + 30 * heating, abs=3
    )


@pytest.mark.parametrize("outcomes", [[0, 0, 0, 0], [0, 0, 1, 1]])
def test_logistic_fit_stays_finite_on_one_class_or_separable_classes(outcomes):
    features = np.column_stack([np.ones(4), [-1e6, -1, 1, 2]])
    assert np.isfinite(solvers.fit_logistic(features, np.array(outcomes))).all()


@pytest.fixture(scope="module")
def joined(spark, landing):
    return materialize(layers.weather_with_demand(spark, landing))


def test_predictions_are_partition_invariant_and_have_no_target_leakage(
    joined, tmp_path
):
    is_last_day = F.col("date") == dt.date(2024, 12, 31)
    modified_df = joined.withColumn(
        "demand_mwh", F.when(is_last_day, 1.0).otherwise(F.col("demand_mwh"))
    )
    first, second = (
        train_forecaster(df, 2023, str(tmp_path / name))
        .predictions.select("region", "date", "predicted_mwh", "peak_probability")
        .collect()
        for name, df in (("first", joined), ("second", modified_df.repartition(5)))
    )
    assert sorted(first) == sorted(second)


def test_climate_zone_clustering_converges_and_is_deterministic(spark, landing):
    profiles_df = materialize(
        climate_zones.build_temperature_profiles(layers.clean_weather(spark, landing))
    )
    zones_df = QUERIES["station_climate_clusters"](spark, landing)
    actual = zones_df.join(profiles_df, "station").toPandas()
    profiles = np.stack(actual.profile)
    centroids = np.stack([profiles[actual.cluster == n].mean(axis=0) for n in range(6)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == actual.cluster).all()
    assert actual.distance_c.to_numpy() == pytest.approx(distances.min(axis=1))
    assert actual.annual_temp_c.to_numpy() == pytest.approx(profiles.mean(axis=1))
    assert (np.diff(centroids.mean(axis=1)) > 0).all()
    assert (actual.distance_c**2).sum() < 0.3 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert_same_rows(
        climate_zones.assign_climate_zones(
            profiles_df.orderBy(F.rand(1)).repartition(5)
        ),
        zones_df,
    )


@pytest.mark.parametrize(
    ("temps", "clusters"), [([9, 9], [0, 0]), ([9, 1, 9, 5], [2, 0, 2, 1])]
)
def test_climate_zone_count_does_not_exceed_distinct_profile_count(
    spark, temps, clusters
):
    records = [(f"S{n}", [float(temp)] * 12) for n, temp in enumerate(temps)]
    zones_df = climate_zones.assign_climate_zones(
        rows.table(spark, "station string, profile array<double>", records)
    )
    assert rows.values(zones_df.orderBy("station"), "cluster") == clusters


def test_adjust_breaks_removes_level_shifts_and_preserves_shared_trend(spark):
    rng = np.random.default_rng(0)
    month_dates = [dt.date(2015 + n // 12, n % 12 + 1, 1) for n in range(120)]
    seasonality = np.cos(np.arange(120) * np.pi / 6)
    shared_signal = rng.normal(0, 2, 120) + np.arange(120) * 0.02
    true_temps = np.array(
        [
            n + (8 + n / 3) * seasonality + shared_signal + rng.normal(0, 0.15, 120)
            for n in range(13)
        ]
    )
    shifts = {(0, 40): 2.0, (1, 30): -1.5, (1, 85): 1.2, (12, 60): 3.0}
    observed_temps = true_temps.copy()
    for (station, month), shift in shifts.items():
        observed_temps[station, :month] -= shift
    records = [
        (f"S{s:02}", month_dates[m], round(t, 1))
        for (s, m), t in np.ndenumerate(observed_temps)
    ]
    monthly_df = rows.table(
        spark, "station string, month_date date, avg_temp_c double", records
    )
    # The last station is on another continent, so it has no neighbors to detect its break against.
    sites = [(f"S{n:02}", 40 + n / 20, -78.0) for n in range(12)] + [("S12", 0.0, 20.0)]
    positions_df = rows.table(
        spark, "station string, latitude double, longitude double", sites
    )

    actual = (
        breaks.adjust_breaks(monthly_df, positions_df)
        .orderBy("station", "month_date")
        .toPandas()
    )
    detected_breaks = actual[actual.is_break]
    assert list(zip(detected_breaks.station, detected_breaks.month_date)) == [
        (f"S{station:02}", month_dates[month])
        for station, month in shifts
        if station != 12
    ]
    assert (
        np.abs(actual.adjusted_temp_c.to_numpy().reshape(13, 120) - true_temps)[
            :12
        ].max()
        < 0.25
    )
    assert (actual[actual.station > "S01"].adjustment_c == 0).all()


def find_optimal_segments(values, weights, penalty, min_size):
    """Return optimal segment labels for one series by evaluating every start for each end."""
    best = [(0, [])]
    for end in range(1, len(values) + 1):
        candidates = [(-np.inf, [])]
        for start in range(end):
            segment_weights = weights[start:end]
            if np.count_nonzero(segment_weights) >= min_size:
                score = sum(segment_weights * values[start:end]) ** 2 / sum(
                    segment_weights
                )
                candidates.append(
                    (best[start][0] + score - penalty, [*best[start][1], start])
                )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return np.searchsorted(best[-1][1][1:], np.arange(len(values)), side="right")


@pytest.mark.parametrize("shortest", [1, 6])
def test_pruned_search_finds_optimal_segments_with_per_series_penalties(shortest):
    rng = np.random.default_rng(shortest)
    shape = (40, 70)
    levels = (rng.normal(0, 2, shape) * (rng.random(shape) < 0.06)).cumsum(axis=1)
    values = levels + rng.normal(0, 1, shape)
    weights = rng.uniform(0.5, 2, shape) * (
        rng.random(shape) < np.linspace(0, 1.2, 40)[:, None]
    )
    penalties = rng.choice([0.5, 4, 25], len(values))
    expected = [
        find_optimal_segments(*args, shortest)
        for args in zip(values, weights, penalties)
    ]
    assert (
        breaks._assign_segments(values, weights, penalties, shortest) == expected
    ).all()


def test_batched_adjustments_match_single_station_adjustments():
    rng = np.random.default_rng(2)
    series_by_station = {}
    for n, shape in enumerate([(9, 60), (5, 36), (1, 48), (9, 8), (7, 90)]):
        temps = rng.normal(0, 2, shape[1]) + rng.normal(0, 0.1, shape)
        temps[0, : shape[1] // 2] += 2
        temps[1:][rng.random(temps[1:].shape) < 0.05] = np.nan
        series_by_station[f"S{n}"] = np.arange(shape[1]) + 24_000 + n, temps
    batched = breaks._compute_adjustments(series_by_station, breaks.BreakSearch())
    assert list(batched[batched.is_break].station) == ["S0", "S1", "S4"]
    for station, series in series_by_station.items():
        single = breaks._compute_adjustments({station: series}, breaks.BreakSearch())
        assert single.equals(batched[batched.station == station].reset_index(drop=True))


def test_adjust_breaks_aggregates_series_once_and_scales_partitions_with_station_count(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(breaks, "SUBJECTS_PER_TASK", 2, raising=False)
    stations_df = spark.range(22).selectExpr(
        "string(id) AS station", "40 + id / 20 AS latitude"
    )
    months_expr = (
        "explode(sequence(DATE '2020-01-01', DATE '2021-12-01', INTERVAL 1 MONTH))"
    )
    monthly_df = stations_df.selectExpr(
        "station", f"{months_expr} AS month_date", "10D AS avg_temp_c"
    )
    adjusted_df = breaks.adjust_breaks(
        monthly_df, stations_df.selectExpr("*", "-78D AS longitude")
    )
    adjusted_df.explain()
    plan = capsys.readouterr().out
    assert "collect_list" not in plan and ", 11), REPARTITION_BY_NUM" in plan
    assert rows.values(adjusted_df, "adjusted_temp_c") == [10] * 22 * 24


def test_boundary_tuning_selects_stations_that_predict_demand(spark):
    rng = np.random.default_rng(1)
    west_temps, east_temps, unrelated_temps = rng.integers(0, 350, (3, 200))
    # Western weather extends into the east box; eastern weather extends north of the east box.
    temps_by_site = {
        (1.2, 1.2): west_temps,
        (1.2, 2.2): west_temps,
        (1.2, 3.7): east_temps,
        (2.2, 3.7): east_temps,
        (-0.2, 1.2): unrelated_temps,
    }
    records = [
        observation(
            f"{site} {n}", day(offset), temp, temp, latitude=site[0], longitude=site[1]
        )
        for site, temps in temps_by_site.items()
        for n in range(5)
        for offset, temp in enumerate(temps + rng.integers(-20, 20, 200))
    ]
    demand_records = [
        (day(offset), region, 1000.0 + abs(temp - 180))
        for region, temps in (("W", west_temps), ("E", east_temps))
        for offset, temp in enumerate(temps)
    ]
    silver_df = materialize(rows.silver(spark, records))
    inputs = (
        silver_df,
        stations.current_positions(silver_df),
        rows.table(
            spark, "date date, region_code string, demand_mwh double", demand_records
        ),
    )
    markets = [Market("W", 0, 2, 0, 2), Market("E", 0, 2, 2, 4)]
    tuned_markets = boundaries.tune_markets(*inputs, markets)
    metrics = {
        row.region: row
        for row in boundaries.compare_markets(*inputs, markets, tuned_markets).collect()
    }
    station_counts = {
        region: (row.old_stations, row.new_stations) for region, row in metrics.items()
    }
    assert station_counts == {"W": (5, 10), "E": (10, 10), "OTHER": (10, 5)}
    assert metrics["E"].old_r_squared < 0.6 and metrics["E"].new_r_squared > 0.98
    assert metrics["W"].new_r_squared >= metrics["W"].old_r_squared


def test_break_adjustment_removes_alternating_shifts_without_false_positives(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    true_temps = 10 + rng.normal(0, 3, 480) + rng.normal(0, 0.15, (6, 480))
    observed_temps = true_temps.copy()
    break_months = range(50, 450, 50)
    for i, month in enumerate(break_months):
        observed_temps[0, :month] += 2 * (-1) ** i
    records = [
        observation(
            f"S{s}", dt.date(1980 + m // 12, m % 12 + 1, d), *[round(10 * t)] * 2
        )
        for (s, m), t in np.ndenumerate(observed_temps)
        for d in range(1, 21)
    ]
    rows.write_landing_file(
        tmp_path / "weather_daily.parquet", "weather_daily", records
    )
    adjusted_df = QUERIES["station_break_adjustment"](spark, str(tmp_path))
    actual = adjusted_df.toPandas().sort_values(["station", "month_date"])
    assert list(np.flatnonzero(actual.is_break)) == list(break_months)
    assert np.abs(actual.adjusted_temp_c.to_numpy() - true_temps.ravel()).max() < 0.3


def test_archive_adjustment_handles_breaks_gaps_and_outliers_in_every_series(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    shifts = np.zeros((9, 400))
    for i, month in enumerate(range(20, 380, 10)):
        shifts[i % 9, :month] += rng.choice([-1, 1]) * rng.uniform(1, 2.7)
    temps = rng.normal(10, 3, 400) + rng.normal(0, 0.15, shifts.shape) - shifts
    temps += rng.choice([0, 8, 999], shifts.shape, p=[0.96, 0.01, 0.03])
    records = [
        observation(
            f"S{s}",
            month_date=dt.date(1950 + m // 12, m % 12 + 1, 15),
            temp_mean=10 * t,
        )
        for (s, m), t in np.ndenumerate(temps.round(1))
    ]
    rows.write_landing_file(
        tmp_path / "monthly_archive.parquet", "monthly_archive", records
    )
    adjusted_df = QUERIES["archive_break_adjustment"](spark, str(tmp_path))
    actual = adjusted_df.toPandas().sort_values(["station", "month_date"])
    assert list(actual.groupby("station").is_break.sum()) == [4] * 9
    assert np.quantile(np.abs(actual.adjustment_c - shifts[temps < 60]), 0.99) < 0.3


def test_boundary_tuning_iterates_until_convergence_and_counts_distinct_stations(spark):
    temps, noise = np.random.default_rng(4).integers(0, 350, (2, 120))
    # Excluding the noisy station would give a perfect fit but leave only four distinct station IDs.
    sites = [(name, 0.7, 0.2, temps) for name in "AAABC"] + [("noisy", 0.2, 0.2, noise)]
    sites += [("roaming", 0.7, 0.2, temps), ("roaming", 0.7, 0.7, temps)]
    records = [
        observation(
            name, day(offset), temp, temp, latitude=latitude, longitude=longitude
        )
        for name, latitude, longitude, series in sites
        for offset, temp in enumerate(series)
    ]
    records += [
        observation(f"rain {n}", temp_max=None, latitude=0.7, longitude=1.2 + n / 2)
        for n in range(5)
    ]
    demand_records = [
        (day(offset), "M", 1000.0 + abs(temp - 180))
        for offset, temp in enumerate(temps)
    ]
    silver_df = materialize(rows.silver(spark, records))
    demand_df = rows.table(
        spark, "date date, region_code string, demand_mwh double", demand_records
    )
    search_config = boundaries.BoundarySearch(steps_degrees=(-0.5, 0.5))
    positions_df = stations.current_positions(silver_df.where("station != 'noisy'"))
    tuned_markets = boundaries.tune_markets(
        silver_df, positions_df, demand_df, [Market("M", 0, 1, 0, 1)], search_config
    )
    assert tuned_markets == [Market("M", 0, 1, 0, 3.5)]


def test_solvers_raise_on_non_convergence(monkeypatch):
    monkeypatch.setattr(solvers, "MAX_ITERATIONS", 1)
    features = np.column_stack([np.ones(9), np.arange(9)])
    with pytest.raises(ArithmeticError, match="converge"):
        solvers.fit_huber(features, np.array([*range(8), 1000.0]), 0.1)
    with pytest.raises(ArithmeticError, match="converge"):
        solvers.fit_logistic(features, np.arange(9) > 4)
