"""Base class for streaming jobs with one directory, one checkpoint and idempotent micro-batches.

Observations arrive up to a century late and must not be dropped, so jobs use no watermarks.
Instead, each job reduces its input to partial aggregates that can be merged in any order. These
are stored in the ``streaming.batches`` tables, which each micro-batch updates incrementally.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermoload.runtime.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that maintains ``target/table`` alongside its checkpoint and state.

    On restart, Spark replays any uncommitted micro-batch, so :meth:`process` must be
    idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")

    @abstractmethod
    def prepare(self, *sources: DataFrame) -> DataFrame:
        """Build the streaming plan, whose filters and projections are pushed down to file scans."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of :meth:`prepare` output."""

    def start(self, *sources: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. With no ``interval`` (e.g. '5 minutes'), stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*sources)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(scratch_scope()(self.process))
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        self.start(*sources).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current rows of the job's output table."""

    def append(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to a log. A replay overwrites its partition to avoid duplicates."""
        df.write.parquet(f"{self.target}/{name}/batch_id={batch_id}", mode="overwrite")

    def read_log(self, name: str) -> DataFrame:
        """Return all rows written to a log by :meth:`append`, including their ``batch_id``."""
        return self.spark.read.parquet(f"{self.target}/{name}")
