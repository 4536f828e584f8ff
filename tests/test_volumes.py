"""Tests for the shuffle, write and per-task data volumes of jobs and reports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests import rows
from tests.comparison import assert_same_rows
from tests.rows import body, day, observation, page, report, update
from thermoload.jobs import catalog
from thermoload.operators import demand_series, infill, joins
from thermoload.plans.registry import all_queries
from thermoload.runtime import files, tasks
from thermoload.sinks import tables

QUERIES = all_queries()
DAYS = [day(n) for n in range(500)]
NAMES = [f"N{n}" for n in range(8)]
CHANGED_DAYS = DAYS[::5]
ROW_LEVEL_TABLES = ("silver_weather", "bronze_demand", "silver_demand")


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Write 500 days for eight stations and regions, revising every fifth day of the first."""
    revised_reports = [report(str(date), "7", NAMES[0]) for date in CHANGED_DAYS]
    records_by_table = {
        "weather_daily": [observation(name, date) for name in NAMES for date in DAYS],
        "weather_updates": [
            update(n, station=NAMES[0], date=date, temp_max=260)
            for n, date in enumerate(CHANGED_DAYS)
        ],
        "demand_rows": [
            report(str(date), respondent=name) for name in NAMES for date in DAYS
        ],
        "demand_pages": [page(1, body(revised_reports))],
    }
    landing_dir = tmp_path_factory.mktemp("landed")
    for name, records in records_by_table.items():
        rows.write_landing_file(landing_dir / f"{name}.parquet", name, records)
    return str(landing_dir)


@pytest.fixture
def joined_by_shuffle(setting, monkeypatch):
    """Lower the broadcast limit and record the input row count of each salted shuffle join."""
    setting(joins.BROADCAST_LIMIT_SETTING, 1000)
    row_counts, salted_join = [], joins.salted_join

    def spy_salted_join(df, *args):
        row_counts.append(df.count())
        return salted_join(df, *args)

    monkeypatch.setattr(joins, "salted_join", spy_salted_join)
    return row_counts


@pytest.fixture
def shuffles(monkeypatch):
    """Record the shuffle count of the first write to each directory, keyed by directory name."""
    shuffle_counts = {}
    write_parquet = DataFrameWriter.parquet

    def spy_write_parquet(writer, path, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        shuffle_counts.setdefault(Path(path).name, plan.count(" Exchange "))
        write_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write_parquet)
    return shuffle_counts


@pytest.mark.parametrize(
    ("limit", "most"), [(0, 9000), (500, 3000), (5000, 350), (10**6, 300)]
)
def test_prefilter_preserves_rows_and_matches_at_any_broadcast_limit(
    spark, setting, limit, most
):
    setting(joins.BROADCAST_LIMIT_SETTING, limit)
    df = spark.range(9000).selectExpr("nullif(id, 7) AS key", "id AS _block")
    keys_df = spark.range(0, 9000, 30).selectExpr("int(nullif(id, 60)) AS key")
    candidates_df, unmatched_df = joins.LookupTable.of(keys_df).sift(df, ["key"])
    assert_same_rows(candidates_df.unionByName(unmatched_df), df)
    assert unmatched_df.join(keys_df, "key").isEmpty() and candidates_df.count() <= most


def test_small_partitions_are_compacted_into_one_file_each(spark, tmp_path):
    month = f"int(id % IF(id % 1000 < 100, {tables.MAX_OPEN_FILES + 5}, {tables.MAX_OPEN_FILES}))"
    df = spark.range(0, 3000, 1, 3).selectExpr(
        f"add_months(DATE '2020-01-01', {month}) AS date"
    )
    table = tables.StoredTable(spark, str(tmp_path / "table"))
    table.replace(
        tables.cluster_small_partitions(df, tables.by_month()), tables.by_month()
    )
    partition_dirs = sorted(Path(table.path).glob("part_month=*"))
    file_counts = [
        len(list(directory.glob("*.parquet"))) for directory in partition_dirs
    ]
    assert file_counts == [3] * tables.MAX_OPEN_FILES + [1] * 5
    assert_same_rows(table.read(), df)


def test_large_partitions_are_not_rewritten_after_interrupted_move(
    spark, tmp_path, monkeypatch
):
    def move_and_fail(*args):
        move_contents(*args)
        raise InterruptedError

    def get_file_names(directory):
        paths = Path(directory).glob("part_year=202[34]/*.parquet")
        return {path.name for path in paths}

    date_expr = (
        "make_date(IF(id < 2, 2021 + int(id), 2023 + int(id % 2)), 1, 1) AS date"
    )
    df = spark.range(400_000).selectExpr(date_expr, "id", "xxhash64(id) AS value")
    table = tables.StoredTable(spark, str(tmp_path / "table"))
    table.replace(df, tables.by_year())
    with monkeypatch.context() as patch:
        patch.setattr(tables.StoredTable, "finish_pending_change", lambda self: None)
        table.replace_keys(df.filter("id < 9").drop("value"), df.filter("id = 1"))
    staged_files = get_file_names(f"{table.path}/_change/rows")
    move_contents = files.move_contents
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_contents", move_and_fail)
        table.finish_pending_change()
    table.finish_pending_change()
    assert staged_files and staged_files <= get_file_names(table.path)
    assert_same_rows(table.read(), df.filter("id = 1 OR id >= 9"))


def test_infill_fills_long_outages_without_salted_join(spark, joined_by_shuffle):
    # The dates span 1970-01-01, where day and block numbers change sign.
    days = [day(n - 19_500) for n in range(400)]
    weather = [
        observation(name, date)
        for name in NAMES[:3]
        for date in days
        if date != days[99]
    ]
    weather += [observation("OUT", date, 140) for date in days[5:40] + days[300:390]]
    filled_df = infill.fill_temperatures(rows.silver(spark, weather), day(0)).filter(
        "is_filled"
    )
    expected = [("OUT", date, 7) for date in days[40:300] if date != days[99]]
    assert (
        sorted(rows.collect_tuples(filled_df, "station", "date", "temp_avg_c"))
        == expected
    )
    assert not joined_by_shuffle


@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_set_in_session(
    spark, tmp_path, setting, chosen, codec
):
    if chosen:
        setting("spark.sql.parquet.compression.codec", chosen)
    weather_df = rows.make_df(
        spark, "weather_daily", [observation("A", date) for date in DAYS]
    )
    table = tables.StoredTable(spark, str(tmp_path / "table"))
    for partitioning in (tables.by_year(), None):
        table.replace(weather_df, partitioning)
        footers = map(pq.read_metadata, Path(table.path).rglob("*.parquet"))
        row_groups = (footer.row_group(0) for footer in footers if footer.num_rows)
        assert {row_group.column(0).compression for row_group in row_groups} == {codec}
        assert_same_rows(table.read(), weather_df)


@pytest.fixture
def dealt_out(spark, landed, monkeypatch, capsys):
    """Return a helper asserting that a query repartitions each scan by size before aggregating."""
    size = Path(landed, "demand_rows.parquet").stat().st_size
    monkeypatch.setattr(
        demand_series, "DEMAND_BYTES_PER_TASK", size / 499.5, raising=False
    )

    def assert_repartitioned(query_name, scans):
        QUERIES[query_name](spark, landed).explain()
        *plans_above_scans, _ = capsys.readouterr().out.split("FileScan")
        first_shuffles = [
            fragment.rsplit(" Exchange ", 1)[1] for fragment in plans_above_scans
        ]
        assert len(first_shuffles) == scans
        for fragment in first_shuffles:
            assert (
                ", 500), REPARTITION_BY_NUM" in fragment and "Aggregate" not in fragment
            )

    return assert_repartitioned


def test_published_forecast_error_repartitions_before_aggregating(dealt_out):
    dealt_out("published_forecast_error", scans=2)


def test_seasonal_profile_repartitions_before_aggregating(dealt_out):
    dealt_out("demand_seasonal_profile", scans=1)


def test_seasonal_profile_uses_one_seasonal_and_two_daily_hash_aggregates(
    spark, landed, capsys
):
    profile_df = QUERIES["demand_seasonal_profile"](spark, landed)
    profile_df.explain()
    assert capsys.readouterr().out.split(" Exchange ")[-2].count("HashAggregate") == 3
    overall_df = profile_df.filter("month IS NULL AND day_of_week IS NULL")
    assert (
        rows.collect_tuples(overall_df, "days", "avg_demand_mwh", "demand_index")
        == [(500, 100, 1)] * 8
    )


def test_load_duration_repartitions_before_aggregating(dealt_out):
    dealt_out("load_duration", scans=1)


@pytest.mark.parametrize(
    ("stored_mb", "count"), [(300, 150), (1000, 200), (20_000, 10_000)]
)
def test_demand_partition_count_is_capped_only_when_it_saves_memory(
    spark, landed, setting, monkeypatch, capsys, stored_mb, count
):
    setting("spark.sql.files.minPartitionNum", 8)
    monkeypatch.setattr(
        tasks, "_stored_bytes", lambda _: stored_mb * 2**20, raising=False
    )
    QUERIES["load_duration"](spark, landed).explain()
    assert f", {count}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_partition_count_is_not_capped_when_tasks_would_be_too_large(
    spark, landed, setting, monkeypatch, capsys
):
    setting("spark.sql.files.minPartitionNum", 8)
    monkeypatch.setattr(tasks, "_stored_bytes", lambda _: 8000 * 2**20)
    QUERIES["load_duration"](spark, landed).explain()
    assert ", 4000), REPARTITION_BY_NUM" in capsys.readouterr().out
