"""Station-level streaming jobs: validated updates, latest conditions and extreme spells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoload.functions.dates import utc_date
from thermoload.functions.markets import energy_region
from thermoload.operators import events
from thermoload.operators.changes import UPSERT
from thermoload.operators.cleaning import clean_weather, convert_weather
from thermoload.operators.quality import TEMPERATURE_RULES, QualityValidator
from thermoload.operators.settings import MarketSettings
from thermoload.operators.summaries import RECENT_DAYS
from thermoload.operators.windows import greatest_per_key
from thermoload.runtime.scratch import materialize
from thermoload.sinks.tables import by_recent_year
from thermoload.streaming.batches import PartialAggregateTable, KeyedTable
from thermoload.streaming.runner import StreamJob

UPDATE_KEY_COLUMNS = ("update_id", "station", "date")
UPDATE_MEASURE_COLUMNS = (
    "temp_max_c",
    "temp_min_c",
    "precipitation_mm",
    "snowfall_cm",
    "snow_depth_mm",
    "data_quality_score",
    "days_late",
)
# Station condition columns, in the sort order used to select the latest observation.
CONDITION_COLUMNS = (
    "date",
    "temp_max_c",
    "temp_min_c",
    "precipitation_mm",
    "data_quality_score",
)
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class CleanUpdates(StreamJob):
    """Appends valid, deduplicated upserts with their market and arrival delay in days.

    The ``violations`` log counts the updates that failed each rule, per micro-batch.

    Deduplication uses an aggregation, so duplicates are combined before the shuffle and no single
    task receives every copy of an update. An update is new if the first batch that contained it
    is also the latest.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        settings: MarketSettings = MarketSettings(),
    ):
        super().__init__(spark, target)
        self.markets = settings.markets

    def start(self, *sources: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, defaulting to off-heap RocksDB state as IDs never expire."""
        if self.spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is not None:
            return super().start(*sources, interval=interval)
        self.spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE_PROVIDER)
        try:
            return super().start(*sources, interval=interval)
        finally:
            self.spark.conf.unset(STATE_STORE_PROVIDER_KEY)

    def prepare(self, updates_df: DataFrame) -> DataFrame:
        upserts_df = updates_df.filter(F.col("change_type") == UPSERT)
        converted_df = (
            convert_weather(upserts_df, "update_id", "received_at")
            .withColumn("days_late", F.datediff(utc_date("received_at"), "date"))
            .select(
                *UPDATE_KEY_COLUMNS, "latitude", "longitude", *UPDATE_MEASURE_COLUMNS
            )
        )
        # In a stream, current_timestamp() is the micro-batch timestamp and is stable on replay.
        return (
            converted_df.withColumn("batch_time", F.current_timestamp())
            .groupBy(*converted_df.columns)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        region_col = energy_region(self.markets).alias("energy_region")
        new_df = batch_df.filter("is_new").select(
            *UPDATE_KEY_COLUMNS, region_col, *UPDATE_MEASURE_COLUMNS
        )
        validator = QualityValidator(new_df, "weather_updates", TEMPERATURE_RULES)
        self.append("table", validator.kept, batch_id)
        self.append("violations", validator.violations(), batch_id)

    def read(self) -> DataFrame:
        return self.read_log("table").drop("batch_id")


def _latest(observations: DataFrame) -> DataFrame:
    return greatest_per_key(observations, ["station"], CONDITION_COLUMNS)


class LatestConditions(StreamJob):
    """Maintains the latest observation for each station, by observation date.

    Rows dated after ``today`` on arrival are dropped as invalid. ``today`` defaults to the current
    UTC date. No incoming row signals that a station has stopped reporting, so ``is_silent`` is
    computed in :meth:`read` rather than stored.
    """

    def __init__(self, spark: SparkSession, target: str, today: dt.date | None = None):
        super().__init__(spark, target)
        self.today = F.lit(today) if today else utc_date(F.current_timestamp())
        self.table = PartialAggregateTable(spark, f"{self.target}/table", None, _latest)

    def prepare(self, weather_df: DataFrame) -> DataFrame:
        observations_df = clean_weather(weather_df).filter(F.col("date") <= self.today)
        return observations_df.select("station", *CONDITION_COLUMNS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(_latest(batch_df), batch_id)

    def read(self) -> DataFrame:
        is_silent = F.datediff(self.today, "date") > RECENT_DAYS
        return self.table.read().withColumn("is_silent", is_silent)


class ExtremeSpells(StreamJob):
    """Maintains each station's spells of extreme heat or cold.

    The state stores runs of any length, since a late row can merge two short runs into a spell.
    Runs are partitioned by end date. A row can only affect runs ending on or after the previous
    day, so on-time rows avoid scanning historical partitions. Only changed runs are written.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        path = f"{self.target}/state/runs"
        self.runs = PartialAggregateTable(
            spark, path, by_recent_year("end_date"), events.unite_runs
        )
        self.table = KeyedTable(
            spark, f"{self.target}/table", [*events.SPELL_KEY, "end_date"]
        )

    def prepare(self, weather_df: DataFrame) -> DataFrame:
        return clean_weather(weather_df).select(
            "station", "date", "temp_max_c", "temp_min_c"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = events.find_extreme_runs(batch_df)
        new_df, stale_df = (
            self._unite(materialize(new_df), batch_id)
            if batch_id
            else (new_df, new_df.limit(0))
        )
        new_df = self.runs.add(new_df, batch_id)
        self.table.publish(
            new_df.unionByName(stale_df), events.select_spells(new_df), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _unite(
        self, batch_runs_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Merge incoming and stored runs; return the new runs and the stored ones they replace."""
        min_start_date = (
            batch_runs_df.agg(F.min("start_date")).first()[0] or dt.date.max
        )
        lookback_date = dt.date.fromordinal(max(min_start_date.toordinal() - 1, 1))
        stations_df = batch_runs_df.select("station").distinct()
        stored_df = self.runs.read(
            batch_id - 1,
            lambda table: table.read_since(lookback_date).join(
                stations_df, "station", "left_semi"
            ),
        )
        stored_df = materialize(stored_df)
        merged_df = materialize(events.unite_runs(stored_df.unionByName(batch_runs_df)))
        return merged_df.subtract(stored_df), stored_df.subtract(merged_df)
