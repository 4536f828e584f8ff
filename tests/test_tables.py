"""Tests for table overwrites, partial updates, failure recovery and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests import rows
from tests.rows import day
from thermoload.operators.joins import BROADCAST_LIMIT_SETTING
from thermoload.runtime import scratch
from thermoload.sinks import tables
from thermoload.sinks.tables import MissingTableError, StoredTable

SCHEMA = "date date, value bigint"
INITIAL_ROWS = [
    (day(-400), 1),
    (day(-1), 2),
    (day(0), 3),
    (day(0), 3),
    (day(1), 4),
    (None, 5),
]


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def table(spark, tmp_path):
    parquet_table = StoredTable(spark, str(tmp_path / "table"))
    parquet_table.replace(rows.table(spark, SCHEMA, INITIAL_ROWS), tables.by_year())
    return parquet_table


def read_stored_values(table):
    return sorted(rows.values(table.read(), "value"))


def test_replace_overwrites_rows_schema_and_partitioning(spark, table, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    by_length = tables.Partitioning("part_length", "name", "length({0})")
    table.replace(rows.table(spark, "name string", [("a",)]), by_length)
    assert rows.collect_tuples(table.read()) == [("a",)]
    table.replace(rows.table(spark, SCHEMA, []), tables.by_month())
    assert (table.read().columns, table.read().count()) == (["date", "value"], 0)


def test_create_fails_if_table_exists(spark, table):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        table.create(rows.table(spark, SCHEMA, []))
    assert read_stored_values(table) == [1, 2, 3, 3, 4, 5]


def test_failed_replace_preserves_existing_table_and_creates_no_new_table(spark, table):
    failing_df = spark.range(9).selectExpr(
        "IF(id < 8, id, raise_error('disk full')) AS value"
    )
    new_table = StoredTable(spark, f"{table.path}_new")
    for target in (table, new_table):
        with pytest.raises(Exception, match="disk full"):
            target.replace(failing_df)
    assert read_stored_values(table) == [1, 2, 3, 3, 4, 5]
    with pytest.raises(MissingTableError):
        new_table.read()


def test_replace_can_read_from_target_table(table):
    table.replace(table.read().filter("value > 3"))
    assert read_stored_values(table) == [4, 5]


def test_non_broadcast_change_writes_one_file_per_partition(
    spark, table, setting, monkeypatch
):
    df = spark.range(9000).selectExpr(
        "DATE '2021-01-01' + int(id % 1000) AS date", "id AS value"
    )
    table.replace(df, tables.by_year())
    setting(BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "finish_pending_change", lambda self: None)
        table.replace_keys(df.filter("value % 7 = 0"), df.limit(0))
    assert len(list(Path(table.path, "_change/rows").rglob("*.parquet"))) == 3
    table.finish_pending_change()
    assert read_stored_values(table) == [value for value in range(9000) if value % 7]


def test_replace_keys_rewrites_only_affected_partitions_and_can_empty_one(spark, table):
    untouched_files = set(Path(table.path, "part_year=2021").iterdir())
    keys_df = rows.table(
        spark, "date date", [(day(-1),), (day(0),), (day(400),), (day(800),)]
    )
    for _ in range(2):
        table.replace_keys(
            keys_df, rows.table(spark, SCHEMA, [(day(0), 30), (day(400), 60)])
        )
        assert read_stored_values(table) == [1, 4, 5, 30, 60]
    assert set(Path(table.path, "part_year=2021").iterdir()) == untouched_files
    assert spark.read.parquet(table.path).count() == 5


def test_merge_recovers_from_interrupted_partition_swap_without_loss_or_duplicates(
    spark, table, monkeypatch
):
    def truncate_partition_and_fail(self, partitions):
        rows.table(spark, SCHEMA, []).write.parquet(
            f"{self.path}/part_year=2023", mode="overwrite"
        )
        raise SimulatedFailure

    def upsert(*records):
        updates_df = rows.table(spark, SCHEMA, records)
        table.replace_keys(updates_df.select("date"), updates_df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(StoredTable, "_publish", truncate_partition_and_fail)
        upsert((day(0), 16), (day(-1), 12))
    with pytest.raises(MissingTableError, match="unfinished"):
        table.read()
    for _ in range(2):
        upsert((day(0), 16), (day(-1), 12))
        assert read_stored_values(table) == [1, 4, 5, 12, 16]

    Path(table.path, "_change/published.json").write_text('{"id": "fi')
    upsert((day(0), 26), (day(-1), 22))
    assert read_stored_values(table) == [1, 4, 5, 22, 26]


def test_read_since_prunes_earlier_partitions(table):
    for old_file in Path(table.path, "part_year=2022").glob("*.parquet"):
        old_file.write_text("made unreadable for this test")
    assert rows.collect_tuples(table.read_since(day(1))) == [(day(1), 4)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    outer_df = scratch.materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope():
        scoped_df, count = scratch.materialize_with_size(spark.range(5))
        assert count == 5 and all(
            str(checkpoint_dir) in path for path in scoped_df.inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == paths_before and outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
