"""Scratch storage for intermediate results in the cluster's shared checkpoint folder.

Unlike cached or locally checkpointed blocks, data written there survives executor loss.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from thermoload.runtime import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, defaulting to a temp folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    folder = tempfile.mkdtemp(prefix="thermoload-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named folder under :func:`get_checkpoint_folder` and return its path.

    It is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if no
    scope is active.
    """
    path = f"{get_checkpoint_folder(spark).rstrip('/')}/{prefix}_{uuid.uuid4().hex}"
    cleanup = files.create_temp_folder(spark, path)
    if scope := _scope.get():
        scope.callback(cleanup)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context when it exits.

    This prevents them from accumulating in long-running streaming jobs.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up each step's shuffle files as soon as its output is written.

    Otherwise they remain until garbage collection, so a job with several wide transformations
    needs disk space for all of them at once. An explicit session setting is left unchanged.
    """
    with ExitStack() as stack:
        if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            stack.callback(spark.conf.unset, SHUFFLE_CLEANUP_SETTING)
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back to compute it once and truncate lineage."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_size(
    df: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and compute the row count, or sum of ``weight``, in the same pass."""
    size_expr = F.count("*") if weight is None else F.sum(weight)
    observation = Observation()
    materialized_df = materialize(df.observe(observation, size_expr.alias("total")))
    return materialized_df, observation.get["total"] or 0
