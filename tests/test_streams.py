"""Test that streams match batch results regardless of micro-batching, restarts and replays."""

import datetime as dt
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import rows
from tests.rows import body, day, forecast, hour, observation, page, report, update
from thermoload.sources.landing import stream_input
from thermoload.sources.schemas import LANDING_SCHEMAS
from thermoload.streaming import batches
from thermoload.streaming.demand import NewestDemand
from thermoload.streaming.markets import ForecastOutlook, WeatherDemandJoin
from thermoload.streaming.observations import (
    CleanUpdates,
    ExtremeSpells,
    LatestConditions,
)

TODAY = dt.date(2024, 12, 31)


class StreamJobHarness:
    """Manage a streaming job's landing directories and run it after each input file is written."""

    def __init__(self, spark, base_dir, job, *tables, **options):
        self.spark = spark
        self.folder = base_dir
        self.tables = tables
        self.new_job = lambda: job(spark, str(base_dir / "target"), **options)
        for table in tables:
            (base_dir / table).mkdir()

    def next_file(self, table):
        return (
            self.folder
            / table
            / f"{len(list((self.folder / table).iterdir()))}.parquet"
        )

    def run(self, job=None):
        sources = (
            stream_input(self.spark, str(self.folder / name), name, 1)
            for name in self.tables
        )
        return (job or self.new_job()).catch_up(*sources)

    def run_and_stop_before_the_commit(self):
        job = self.new_job()
        original_process = job.process

        def process_and_interrupt(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise InterruptedError

        job.process = process_and_interrupt
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            self.run(job)

    def deliver(self, records, table=None):
        table = table or self.tables[0]
        rows.write_landing_file(self.next_file(table), table, records)
        return self.run()


def test_redelivered_updates_are_deduplicated_in_output_and_metrics(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, CleanUpdates, "weather_updates")
    first_batch = [update(1), update(2, temp_max=9999), update(3, "delete")]
    rows.write_landing_file(
        harness.next_file("weather_updates"), "weather_updates", first_batch
    )
    harness.run_and_stop_before_the_commit()
    assert sorted(
        rows.values(harness.deliver([*first_batch, update(4)]), "update_id")
    ) == [1, 4]
    violations_df = (
        harness.new_job()
        .read_log("violations")
        .filter("rule_name = 'valid_temp_max_range'")
    )
    actual = sorted(
        rows.collect_tuples(violations_df, "batch_id", "checked_rows", "failed_rows")
    )
    assert actual == [(0, 2, 1), (1, 1, 0)]


def test_stale_page_does_not_overwrite_newer_value(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, NewestDemand, "demand_pages")
    harness.deliver([page(1, body([report(value="1")]))])
    result_df = harness.deliver(
        [page(2, body([report(value="2")]), fetched_at=hour(-1)), page(3, "{")]
    )
    assert rows.collect_tuples(result_df, "demand_mwh", "page_id") == [(1.0, 1)]
    actual = rows.collect_tuples(
        harness.new_job().read_log("failures"), "cause", "batch_id"
    )
    assert actual == [("unreadable", 1)]


def test_stream_join_waits_for_both_sides_and_updates_on_late_data(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, WeatherDemandJoin, "weather_daily", "demand_rows"
    )
    assert harness.deliver([report()] * 2, "demand_rows").isEmpty()
    result_df = harness.deliver([observation(name) for name in "ABCDE"])
    assert (
        rows.collect_tuples(result_df, "station_count", "avg_temp_c") == [(5, 5.0)] * 2
    )
    result_df = harness.deliver([observation("A", temp_max=220)])
    assert (
        rows.collect_tuples(result_df, "station_count", "avg_temp_c") == [(5, 6.0)] * 2
    )


def test_late_arriving_row_merges_adjacent_spells(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, ExtremeSpells, "weather_daily")
    result_df = harness.deliver(
        [observation("A", day(n), 400, 301) for n in (0, 1, 3, 4, 5)]
    )
    assert rows.collect_tuples(result_df, "start_date", "days") == [(day(3), 3)]
    result_df = harness.deliver(
        [observation("A", day(2), 420, 320), observation("A", day(6), 400, 300)]
    )
    assert rows.collect_tuples(result_df, "start_date", "days", "extreme_temp_c") == [
        (day(0), 6, 37.0)
    ]


def test_superseded_forecast_is_retracted_from_market(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, ForecastOutlook, "weather_forecasts")
    assert harness.deliver([forecast("A", day(0), hour(0), 100, 0)]).count() == 1
    assert harness.deliver(
        [forecast("A", day(0), hour(1), 100, 0, latitude=0.0)]
    ).isEmpty()


def test_is_silent_flag_updates_without_new_input(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, LatestConditions, "weather_daily", today=day(30)
    )
    assert rows.values(harness.deliver([observation()]), "is_silent") == [False]
    next_day_stream = LatestConditions(spark, str(tmp_path / "target"), day(31))
    assert rows.values(next_day_stream.read(), "is_silent") == [True]


def hot_days(days):
    return [
        observation(f"{name}{n // 9}", day(n), 400, 301)
        for n in days
        for name in "ABCDE"
    ]


def demand_of(days):
    return [report(str(day(n))) for n in days]


HISTORY_FACTORIES = {
    "weather_daily": hot_days,
    "demand_rows": demand_of,
    "demand_pages": lambda days: [page(len(days), body(demand_of(days)))],
    "weather_forecasts": lambda days: [
        forecast("A", day(n), hour(0), 100, 0) for n in days
    ],
}


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (NewestDemand, ["demand_pages"]),
        (WeatherDemandJoin, ["weather_daily", "demand_rows"]),
        (LatestConditions, ["weather_daily"]),
        (ExtremeSpells, ["weather_daily"]),
        (ForecastOutlook, ["weather_forecasts"]),
    ],
)
def test_micro_batch_write_volume_is_independent_of_history_size(
    spark, tmp_path, job, tables
):
    def process_and_count_written_rows(stream, days, batch_id):
        existing_files = set(Path(stream.target).rglob("*.parquet"))
        sources = (
            rows.make_df(spark, name, HISTORY_FACTORIES[name](days)) for name in tables
        )
        stream.process(stream.prepare(*sources), batch_id)
        new_files = set(Path(stream.target).rglob("*.parquet")) - existing_files
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    row_counts = []
    for num_days in (9, 90):
        stream = job(spark, str(tmp_path / str(num_days)))
        row_counts.append(
            [
                process_and_count_written_rows(stream, range(1, num_days), 0),
                process_and_count_written_rows(stream, [0], 1),
            ]
        )
    (short_backfill, short_increment), (long_backfill, long_increment) = row_counts
    assert long_backfill > 5 * short_backfill and long_increment == short_increment > 0


def test_segment_compaction_preserves_upserts_and_deletes_across_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "SEGMENTS_PER_FOLD", 2)
    table = batches.KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    batch_specs = [
        {0: 1, 1: 2, 2: 1, 3: 1},
        {0: 0},
        {1: 1, 4: 2},
        {},
        {4: 0, 2: 2},
        {0: 1},
        {1: 0},
    ]
    for batch_id, counts_by_key in enumerate(batch_specs):
        keys_df = rows.table(spark, "key int", [(key,) for key in counts_by_key])
        rows_by_key = {
            key: [(key, batch_id)] * count for key, count in counts_by_key.items()
        }
        updates_df = rows.table(spark, "key int, n int", sum(rows_by_key.values(), []))
        for _ in range(1 + (batch_id == 4)):
            table.publish(keys_df, updates_df, batch_id)
        expected |= rows_by_key
        assert sorted(rows.collect_tuples(table.read())) == sorted(
            sum(expected.values(), [])
        )
    assert len(batches.get_active_segments(2**20 - 1)) == 21
