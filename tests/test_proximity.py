"""Test spatial searches against brute-force pairwise computations in NumPy."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import rows
from thermoload.operators import containment, joins, proximity
from thermoload.operators.components import connected_components
from thermoload.operators.containment import assign_areas

STATIONS_SCHEMA = "station string, latitude double, longitude double"


def generate_clustered_points(seed, count, spread):
    """Generate clustered points covering a pole, the antimeridian and duplicate coordinates."""
    rng = np.random.default_rng(seed)
    centres = np.array([(40, -78), (40.3, -78.2), (-16, 180), (90, 0), (0, 0)])
    points = centres[rng.integers(0, len(centres), count)] + rng.normal(
        0, spread, (count, 2)
    )
    points[: count // 10] = points[0]
    return np.column_stack(
        [points[:, 0].clip(-90, 90), (points[:, 1] + 180) % 360 - 180]
    )


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = np.radians(a).T[:, :, None], np.radians(b).T
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(np.minimum(1, np.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


def stations(spark, points):
    return rows.table(
        spark, STATIONS_SCHEMA, [(f"S{n:04}", *point) for n, point in enumerate(points)]
    )


def label_connected_components(adjacency):
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = min_labels
    return labels


@pytest.mark.parametrize(("spread", "stations_per_tile"), [(1.5, 64), (0.02, 8)])
def test_nearest_stations_match_brute_force(spark, spread, stations_per_tile):
    points = generate_clustered_points(1, 400, spread)
    query_points = generate_clustered_points(2, 80, 0.7)
    places_df = stations(spark, query_points).withColumnRenamed("station", "place")
    nearest_df = proximity.nearest_stations(
        places_df, stations(spark, points), 5, 100, stations_per_tile
    )
    expected = [
        (f"S{place:04}", rank + 1, f"S{station:04}", distances[station])
        for place, distances in enumerate(haversine_km(query_points, points).round(3))
        for rank, station in enumerate(distances.argsort(kind="stable")[:5])
        if distances[station] <= 100
    ]
    assert sorted(rows.collect_tuples(nearest_df)) == expected


def test_nearest_stations_scales_partitions_with_place_count(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(proximity, "PLACES_PER_TASK", 1, raising=False)
    count = spark.sparkContext.defaultParallelism + 3
    stations_df = stations(spark, [(40 + n / 1000, -78.0) for n in range(count)])
    nearest_df = proximity.nearest_stations(
        stations_df.withColumnRenamed("station", "place"), stations_df, 1, 100
    )
    nearest_df.explain()
    assert f", {count}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(rows.collect_tuples(nearest_df)) == [
        (f"S{n:04}", 1, f"S{n:04}", 0) for n in range(count)
    ]


def test_colocated_groups_match_brute_force(spark):
    chain = [(10 + 0.0044 * n, 20.0) for n in range(40)]
    points = np.vstack([generate_clustered_points(3, 700, 0.02), chain])
    labels = label_connected_components(haversine_km(points, points) <= 0.5)
    expected = [
        (f"S{n:04}", f"S{label:04}", (labels == label).sum())
        for n, label in enumerate(labels)
    ]
    assert (
        sorted(
            rows.collect_tuples(
                proximity.group_colocated_stations(stations(spark, points))
            )
        )
        == expected
    )
    assert expected[-1][2] == len(chain)


def test_dense_clusters_are_separated_without_all_pairs_join(spark):
    latitude_expr = "40 + id % 2 * 0.0047D + id % 997 * 1e-7 AS latitude"
    longitude_expr = "-78 + id % 1009 * 1e-7 AS longitude"
    stations_df = spark.range(200_000).selectExpr(
        "string(id) AS station", latitude_expr, longitude_expr
    )
    groups_df = (
        proximity.group_colocated_stations(stations_df)
        .select("group_station", "group_size")
        .distinct()
    )
    assert sorted(rows.collect_tuples(groups_df)) == [("0", 100_000), ("1", 100_000)]


def test_rejects_max_distance_below_coordinate_precision(spark):
    with pytest.raises(ValueError, match="precision"):
        proximity.group_colocated_stations(stations(spark, []), max_km=0.001)


def test_connected_components_handles_star_cycle_and_self_loop(spark):
    star = [(0, n) for n in range(1, 50)]
    cycle = [(100 + n, 100 + (n + 1) % 9) for n in range(9)]
    labels_df = connected_components(
        rows.table(spark, "a bigint, b bigint", [*star, *cycle, (-5, -5)])
    )
    stats_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert sorted(rows.collect_tuples(stats_df.drop("component"))) == [
        (-5, -5, 1),
        (0, 49, 50),
        (100, 108, 9),
    ]


@pytest.mark.parametrize("crowd", [256, 3])
def test_assign_areas_matches_brute_force(spark, crowd):
    rng = np.random.default_rng(4)
    points = np.vstack(
        [rng.integers(-40, 40, (500, 2)) / 8, rng.normal(1, 0.05, (100, 2))]
    )
    corners = np.vstack(
        [rng.integers(-48, 40, (200, 2)) / 8, rng.normal(1, 0.05, (100, 2))]
    )
    sizes = 2.0 ** rng.integers(-14, 3, corners.shape)
    boxes = [
        rows.box(n, lat, lat + height, lon, lon + width, priority=n % 3)
        for n, (lat, lon, height, width) in enumerate(np.hstack([corners, sizes]))
    ]
    assigned_df = assign_areas(
        stations(spark, points), rows.make_df(spark, "service_areas", boxes), crowd
    )
    assigned_rows = assigned_df.collect()
    assert len(assigned_rows) == len(points)
    for row in assigned_rows:
        matches = [
            (box["priority"], box["box_id"])
            for box in boxes
            if box["lat_min"] <= row.latitude <= box["lat_max"]
            and box["lon_min"] <= row.longitude <= box["lon_max"]
        ]
        assert (row.matching_boxes, row.box_id) == (
            len(matches),
            min(matches, default=(0, None))[1],
        )


def test_assign_areas_handles_many_overlapping_boxes_without_all_pairs_join(spark):
    points_df = spark.range(100_000).selectExpr(
        "id", "40 + id * 1e-6 latitude", "-78D longitude"
    )
    boxes_df = spark.range(100_000).selectExpr(
        "id AS box_id",
        "string(id) AS region_code",
        "1 AS priority",
        "39.5D AS lat_min",
        "40 + id * 1e-6 AS lat_max",
        "-78.01D AS lon_min",
        "-77.99D AS lon_max",
    )
    correct_df = assign_areas(points_df, boxes_df).filter(
        "box_id = id AND matching_boxes = 100000 - id"
    )
    assert correct_df.count() == 100_000


def test_assign_areas_avoids_partition_skew_for_large_box(spark, setting, monkeypatch):
    setting(joins.BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.files.minPartitionNum", 20)
    monkeypatch.setattr(
        joins, "salted_join", partial(joins.salted_join, rows_per_task=1000)
    )
    partition_sizes = []

    def spy_lookup_join(*args):
        joined_df = joins.lookup_join(*args)
        partition_sizes.extend(
            rows.values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return joined_df

    monkeypatch.setattr(containment, "lookup_join", spy_lookup_join)
    latitude_expr = "IF(id % 5 > 0, 40 + id * 1e-5, NULL) AS latitude"
    points_df = spark.range(0, 25_000, numPartitions=20).selectExpr(
        "id", latitude_expr, "-78D longitude"
    )
    large_box_df = rows.make_df(
        spark, "service_areas", [rows.box(1, 10, 70, -170, -50)]
    )
    counts_df = assign_areas(points_df, large_box_df).groupBy("box_id").count()
    assert dict(rows.collect_tuples(counts_df)) == {1: 20_000, None: 5_000}
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 8_000
