"""Spark sessions with the settings that the jobs are tuned for.

Results don't depend on these settings, so any other session works as well.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied only if not already set by the cluster or ``spark-submit``.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Observations compress far better in Parquet than in a shuffle, so this avoids small files.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}

_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = threading.Lock()


def cluster_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that takes its master and resources from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def create_local_session(
    cores: int | str = "*",
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a local-mode session for samples and tests."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.driver.host": "127.0.0.1",
        "spark.driver.bindAddress": "127.0.0.1",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Observations compress to a few bytes per row, so even small files are worth splitting.
        "spark.sql.files.openCostInBytes": str(512 * 1024),
    }
    return cluster_session("thermoload", {**local_settings, **(settings or {})})


@contextmanager
def default_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Set a session config if it is unset, and unset it when the last thread exits the context."""
    with _ref_counts_lock:
        use_default = _ref_counts[spark, name] > 0 or spark.conf.get(name, None) is None
        if use_default:
            spark.conf.set(name, str(value))
            _ref_counts[spark, name] += 1
    try:
        yield
    finally:
        if use_default:
            with _ref_counts_lock:
                _ref_counts[spark, name] -= 1
                if not _ref_counts[spark, name]:
                    del _ref_counts[spark, name]
                    spark.conf.unset(name)
