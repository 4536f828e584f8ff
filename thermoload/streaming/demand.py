"""Streaming ingestion of demand API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoload.operators.changes import DEMAND_KEY, delivered_demand, newest_demand
from thermoload.runtime.scratch import materialize
from thermoload.sinks.tables import Partitioning, by_year
from thermoload.sources.pages import summarize_page_failures, parse_pages
from thermoload.streaming.batches import PartialAggregateTable
from thermoload.streaming.runner import StreamJob


class NewestDemand(StreamJob):
    """Maintains the most recently fetched value for each region, date and type.

    The table stores each value's fetch time, so a late-arriving older page can't overwrite it.
    The ``failures`` log reports the invalid pages of each micro-batch.
    """

    def __init__(
        self, spark: SparkSession, target: str, partitioning: Partitioning = by_year()
    ):
        super().__init__(spark, target)
        self.table = PartialAggregateTable(
            spark, f"{self.target}/table", partitioning, newest_demand
        )

    def prepare(self, pages_df: DataFrame) -> DataFrame:
        return parse_pages(pages_df).select(
            "page_id", "region_code", "fetched_at", "http_status", "objects"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        pages_df = materialize(batch_df)
        self.append("failures", summarize_page_failures(pages_df), batch_id)
        demand_df = delivered_demand(pages_df).select(
            *DEMAND_KEY, "fetched_at", "page_id", "demand_mwh"
        )
        self.table.add(newest_demand(demand_df), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
