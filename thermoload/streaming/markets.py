"""Market-level streaming jobs: daily weather, the analytical table and the weather forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoload.functions.dates import day_block
from thermoload.operators import forecasts, regional
from thermoload.operators.cleaning import clean_demand, clean_weather, parse_demand
from thermoload.operators.settings import MarketSettings
from thermoload.runtime import files
from thermoload.runtime.concurrency import run_together
from thermoload.sinks.tables import Partitioning, by_month, by_year
from thermoload.streaming.batches import PartialAggregateTable, KeyedTable
from thermoload.streaming.runner import StreamJob

BLOCK_PARTITIONING = Partitioning("part_block", "block", "{0}")


def _get_date_blocks(days_df: DataFrame) -> DataFrame:
    """Return the date and block for each distinct ``day``."""
    return days_df.distinct().select(
        F.date_from_unix_date("day").alias("date"), day_block()
    )


class MarketStream(StreamJob):
    """Base class for jobs that rewrite each date affected by a micro-batch, across all markets."""

    date_column = "date"

    def __init__(self, spark: SparkSession, target: str, settings: MarketSettings):
        super().__init__(spark, target)
        self.settings = settings
        self.table = KeyedTable(spark, f"{self.target}/table", [self.date_column])

    def start(self, *sources: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, rejecting changed settings since the state depends on them."""
        path = f"{self.target}/_settings.json"
        if not (saved_settings := files.read_note(self.spark, path)):
            files.write_note(self.spark, path, self.settings.to_note())
        elif MarketSettings.from_note(saved_settings) != self.settings:
            raise ValueError(
                f"{self.target} was begun under other settings. Give a new target."
            )
        return super().start(*sources, interval=interval)

    def read(self) -> DataFrame:
        return self.table.read()


class RegionalWeather(MarketStream):
    """Maintains daily weather per market, recomputing a date when late observations arrive.

    The state stores the batch operator's partial aggregates, which keeps station counts exact
    with only one state row per station per 64-day block.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        settings: MarketSettings = MarketSettings(),
    ):
        super().__init__(spark, target, settings)
        path = f"{self.target}/state/tallies"
        self.tallies = PartialAggregateTable(
            spark, path, BLOCK_PARTITIONING, regional.combine_tallies
        )

    def prepare(self, weather_df: DataFrame) -> DataFrame:
        start_date = self.settings.since
        markets = self.settings.markets
        readings_df = regional.market_readings(
            clean_weather(weather_df), start_date, markets
        )
        return readings_df.drop("latitude", "longitude")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        dates_df = _get_date_blocks(self.add_readings(batch_df, batch_id))
        self.table.publish(dates_df, self.weather_on(dates_df, batch_id), batch_id)

    def add_readings(self, readings_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge observations into the state and return the affected ``day`` values."""
        partials_df = self.tallies.add(
            regional.pre_aggregate_readings(readings_df, [self.settings.base_c]),
            batch_id,
        )
        return partials_df.filter("of_day").selectExpr("own_day AS day")

    def weather_on(self, dates_df: DataFrame, batch_id: int) -> DataFrame:
        """Compute every market's weather for the given dates from the state."""
        weather_df = regional.zone_weather(
            self.tallies.read_for(dates_df, batch_id), self.settings.base_c
        )
        return regional.with_market_codes(weather_df, self.settings.markets).join(
            dates_df, "date", "left_semi"
        )


class WeatherDemandJoin(RegionalWeather):
    """Joins the weather and demand streams into the analytical table, in any arrival order.

    Both streams feed one query, so the table has a single writer. A date affected by either side
    is rejoined from the state of both, so no stale rows remain.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        settings: MarketSettings = MarketSettings(),
    ):
        super().__init__(spark, target, settings)
        self.demand = PartialAggregateTable(
            spark, f"{self.target}/state/demand", by_year(), lambda df: df
        )

    def prepare(self, weather_df: DataFrame, raw_demand_df: DataFrame) -> DataFrame:
        demand_df = clean_demand(parse_demand(raw_demand_df)).filter(
            F.col("date") >= self.settings.since
        )
        market_demand_df = regional.filter_market_demand(
            demand_df, self.settings.markets
        ).drop("region_name", "units")
        return (
            super()
            .prepare(weather_df)
            .unionByName(market_demand_df, allowMissingColumns=True)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        demand_df = batch_df.filter("zone IS NULL").select(
            "date", "region_code", "demand_mwh"
        )
        weather_days_df, added_demand_df = run_together(
            self.spark,
            lambda: self.add_readings(batch_df.filter("zone IS NOT NULL"), batch_id),
            lambda: self.demand.add(demand_df, batch_id),
        )
        dates_df = _get_date_blocks(
            weather_days_df.union(added_demand_df.select(F.unix_date("date")))
        )
        join_inputs = self.weather_on(dates_df, batch_id), self.demand.read_for(
            dates_df, batch_id
        )
        joined_df = regional.join_weather_with_demand(
            *join_inputs, self.settings.min_stations
        )
        self.table.publish(dates_df, joined_df, batch_id)


class ForecastOutlook(MarketStream):
    """Maintains each market's weather forecast as new forecasts supersede older ones.

    Each affected target date is recomputed in full, so a station whose coordinates changed no
    longer counts toward its previous market. Only the market bounding boxes and base temperature
    settings apply.
    """

    date_column = "target_date"

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        settings: MarketSettings = MarketSettings(),
    ):
        super().__init__(spark, target, settings)
        path = f"{self.target}/state/current_forecasts"
        self.current = PartialAggregateTable(
            spark, path, by_month("target_date"), forecasts.current_forecasts
        )

    def prepare(self, forecasts_df: DataFrame) -> DataFrame:
        return forecasts.filter_valid_forecasts(forecasts_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        added_df = self.current.add(forecasts.current_forecasts(batch_df), batch_id)
        dates_df = added_df.select("target_date").distinct()
        current_df = self.current.read_for(dates_df, batch_id)
        outlook_df = forecasts.market_outlook(
            current_df, self.settings.markets, self.settings.base_c
        )
        self.table.publish(dates_df, outlook_df, batch_id)
