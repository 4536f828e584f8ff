"""Cluster stations into climate zones with k-means on their monthly temperature profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.operators.cleaning import temperature_readings
from thermoload.runtime.scratch import materialize_with_size

MONTHS = 12
STATIONS_PER_TASK = 100_000
SEEDS = range(10)


def build_temperature_profiles(silver: DataFrame) -> DataFrame:
    """Build a ``profile`` of monthly mean temperatures for each station with all twelve months."""
    profile_sql = ", ".join(
        f"max(IF(month = {m + 1}, temp_c, NULL))" for m in range(MONTHS)
    )
    return (
        temperature_readings(silver)
        .groupBy("station", F.month("date").alias("month"))
        .agg((F.avg("twentieths") / 20).alias("temp_c"))
        .groupBy("station")
        .agg(F.count("*").alias("months"), F.expr(f"array({profile_sql}) AS profile"))
        .filter(F.col("months") == MONTHS)
        .drop("months")
    )


def _fit_kmeans(
    profiles: DataFrame, num_zones: int
) -> tuple[DataFrame, list[list[float]]]:
    """Return the profiles with a cluster ``label`` below ``num_zones``, and each label's centroid.

    K-means occasionally produces an empty cluster, in which case it is retried with the next seed.
    """
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    mean_profile = F.expr(
        f"array({', '.join(f'avg(profile[{m}])' for m in range(MONTHS))})"
    )
    for seed in SEEDS:
        if num_zones > 1:
            kmeans = KMeans(
                k=num_zones, seed=seed, initSteps=5, maxIter=300, predictionCol="label"
            )
            labelled = kmeans.fit(vectors).transform(vectors)
        else:
            labelled = vectors.withColumn("label", F.lit(0))
        centroids = dict(labelled.groupBy("label").agg(mean_profile).collect())
        if len(centroids) == num_zones:
            return labelled, [centroids[label] for label in range(num_zones)]
    raise RuntimeError(f"No seed gave {num_zones} non-empty climate zones.")


def assign_climate_zones(profiles: DataFrame, num_zones: int = 6) -> DataFrame:
    """Return each station's ``cluster``, numbered coldest first, and its distance to the centroid.

    The cluster count is capped at the number of distinct profiles. K-means initialization samples
    per partition, so the profiles are first partitioned and sorted deterministically to make the
    result independent of the input layout.
    """
    profiles, station_count = materialize_with_size(profiles)
    num_zones = profiles.select("profile").distinct().limit(num_zones).count()
    partitioned = profiles.repartition(
        station_count // STATIONS_PER_TASK + 2, "station"
    )
    labelled, centroids = _fit_kmeans(
        partitioned.sortWithinPartitions("station"), num_zones
    )

    coldest_first = sorted(
        range(num_zones), key=lambda label: (sum(centroids[label]), centroids[label])
    )
    cluster_ids = F.lit(
        [coldest_first.index(label) for label in range(num_zones)]
    ).cast("array<int>")
    centroid = F.get(F.lit(centroids).cast("array<array<double>>"), "label")
    temp_sum_sql = " + ".join(f"profile[{m}]" for m in range(MONTHS))
    squared_distance_sql = " + ".join(
        f"pow(profile[{m}] - mean[{m}], 2)" for m in range(MONTHS)
    )
    return labelled.withColumns(
        {"cluster": F.get(cluster_ids, "label"), "mean": centroid}
    ).selectExpr(
        "station",
        f"({temp_sum_sql}) / {MONTHS} AS annual_temp_c",
        "cluster",
        f"sqrt({squared_distance_sql}) AS distance_c",
    )
