"""End-to-end tests that run the batch jobs through the CLI."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests import rows
from tests.rows import body, day, observation, page, report, update
from thermoload import cli
from thermoload.jobs import catalog
from thermoload.models.forecasting import score_forecasts
from thermoload.operators.cleaning import without_audit_columns
from thermoload.sinks.tables import StoredTable
from thermoload.sinks.warehouse import Warehouse

TODAY = dt.date(2024, 12, 31)


def run(*args, **options):
    flags = [
        (f"--{name.replace('_', '-')}", str(value)) for name, value in options.items()
    ]
    return cli.main([*args, *(part for flag in flags for part in flag)])


@pytest.fixture(autouse=True)
def test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda name: spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the team's warehouse"))


def read_warehouse_table(warehouse, spec):
    return without_audit_columns(warehouse.table(spec).read())


def test_combined_refresh_writes_nothing_without_bronze_demand(
    warehouse, small, tmp_path, capsys
):
    weather_path = f"{small}/weather_daily.parquet"
    assert (
        run("refresh-weather-energy", weather=weather_path, warehouse=warehouse.root)
        == 1
    )
    assert "ingest-demand" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_demand_ingest_overwrites_table_and_writes_load_reports(
    spark, warehouse, tmp_path, capsys
):
    warehouse.replace(catalog.BRONZE_DEMAND, spark.range(5))
    records = [
        page(1, body([report(), report("x")])),
        page(2, None, region_code="TVA", http_status=502),
    ]
    pages_path = rows.write_landing_file(
        tmp_path / "pages.parquet", "demand_pages", records
    )
    assert run("ingest-demand", pages=pages_path, warehouse=warehouse.root) == 0
    assert "Stored 2 rows" in capsys.readouterr().out
    assert set(
        rows.values(read_warehouse_table(warehouse, catalog.BRONZE_DEMAND), "date")
    ) == {day(0), None}
    assert rows.values(
        warehouse.report("demand_page_failures").read(), "region_code"
    ) == ["TVA"]
    actual = rows.collect_tuples(warehouse.report("demand_load_summary").read())
    assert actual == [(None, 2, day(0), day(0), 100)]


def test_existing_snapshot_is_not_overwritten(spark, tmp_path):
    records = [
        report(kind="NG") | {"timezone": "Eastern"},
        report("2024-01-01"),
        report(respondent="TVA"),
    ]
    pages_path = rows.write_landing_file(
        tmp_path / "pages.parquet", "demand_pages", [page(1, body(records))]
    )
    options = {
        "pages": pages_path,
        "target": tmp_path / "snapshot",
        "start": day(0),
        "end": day(364),
    }
    run("snapshot-demand", respondent="PJM", **options)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("snapshot-demand", respondent="TVA", **options)
    snapshot_df = spark.read.parquet(str(tmp_path / "snapshot"))
    assert rows.collect_tuples(snapshot_df, "respondent", "type", "timezone") == [
        ("PJM", "NG", "Eastern")
    ]


def test_weather_merge_is_idempotent_and_ignores_stale_updates(
    spark, warehouse, tmp_path
):
    records = [observation("A", day(0), 300)] * 2 + [
        observation("A", day(40)),
        observation("B", day(0)),
    ]
    updates = [
        update(1, station="A", date=day(0), temp_max=200),
        update(2, "delete", station="A", date=day(40)),
        update(3, station="C", date=day(99)),
    ]
    weather_path = rows.write_landing_file(
        tmp_path / "weather.parquet", "weather_daily", records
    )
    latest_path = rows.write_landing_file(
        tmp_path / "updates.parquet", "weather_updates", updates
    )
    monthly_options = {
        "warehouse": warehouse.root,
        "namespace": "merged",
        "layout": "months",
    }
    run("refresh-weather", weather=weather_path, **monthly_options)
    bronze = warehouse.table(catalog.BRONZE_WEATHER)
    with pytest.raises(ValueError, match="refresh-from-bronze"):
        run("refresh-weather", weather=bronze.path, warehouse=warehouse.root)
    stale_updates = [
        update(4 + n, received_at=rows.hour(-1), date=day(n), temp_max=111)
        for n in (0, 40)
    ]
    stale_path = rows.write_landing_file(
        tmp_path / "outdated.parquet", "weather_updates", stale_updates
    )
    for updates_path in (latest_path, latest_path, stale_path):
        run("merge-weather", updates=updates_path, warehouse=warehouse.root)
        run(
            "update-monthly-summary",
            weather=bronze.path,
            updates=updates_path,
            warehouse=warehouse.root,
        )
        actual = rows.collect_tuples(
            bronze.read().orderBy("station"), "station", "temp_max", "_update_id"
        )
        assert actual == [("A", 200, 1), ("B", 100, None), ("C", 100, 3)]
        monthly_df = warehouse.table(catalog.MONTHLY_STATIONS).read().orderBy("station")
        actual = rows.collect_tuples(
            monthly_df.selectExpr("station", "max_temp_c", "_refreshed_at IS NOT NULL")
        )
        assert actual == [("A", 20, True), ("B", 10, False), ("C", 10, True)]
    assert (
        spark.table("merged_bronze.bronze_weather")
        .filter("part_month = 202304")
        .count()
        == 1
    )

    empty_demand_path = rows.write_landing_file(
        tmp_path / "rows.parquet", "demand_rows", []
    )
    run("ingest-demand-rows", rows=empty_demand_path, warehouse=warehouse.root)
    run("refresh-from-bronze", warehouse=warehouse.root)
    regional_df = read_warehouse_table(warehouse, catalog.REGIONAL_WEATHER)
    assert sorted(rows.collect_tuples(regional_df, "date", "max_temp_c")) == [
        (day(0), 20),
        (day(99), 10),
    ]


def test_demand_merge_replaces_all_rows_per_key_and_ignores_stale_pages(
    warehouse, tmp_path
):
    initial_rows = [report(), report(), report(kind="DF"), report(period=None)]
    pages = [
        page(1, body([report(value="7"), report(value="-8"), report(value="x")])),
        page(2, body([report(value="9")]), fetched_at=rows.hour(-1)),
    ]
    demand_path = rows.write_landing_file(
        tmp_path / "rows.parquet", "demand_rows", initial_rows
    )
    pages_path = rows.write_landing_file(
        tmp_path / "pages.parquet", "demand_pages", pages
    )
    run("ingest-demand-rows", rows=demand_path, warehouse=warehouse.root)
    stale_path = rows.write_landing_file(
        tmp_path / "older.parquet", "demand_pages", pages[1:]
    )
    for batch_path in (pages_path, pages_path, stale_path):
        run("merge-demand", pages=batch_path, warehouse=warehouse.root)
        actual = sorted(
            rows.values(
                read_warehouse_table(warehouse, catalog.BRONZE_DEMAND), "demand_mwh"
            )
        )
        assert actual == [7, 100, 100]


@pytest.fixture
def built(warehouse, tmp_path):
    """Set up three days of data for five PJM and four TVA stations and return refresh options."""
    stations = [("PJM", n, {}) for n in range(5)]
    stations += [("TVA", n, {"latitude": 35.0, "longitude": -85.0}) for n in range(4)]
    dates = [dt.date(2019, 12, 31), day(0), day(1)]
    weather = [
        observation(f"{code}{n}", date, **coords)
        for code, n, coords in stations
        for date in dates
    ]
    demand = [
        report(str(date), respondent=code) for code in ("PJM", "TVA") for date in dates
    ]
    demand_path = rows.write_landing_file(
        tmp_path / "demand_rows.parquet", "demand_rows", demand
    )
    run("ingest-demand-rows", rows=demand_path, warehouse=warehouse.root)
    weather_path = rows.write_landing_file(
        tmp_path / "weather_daily.parquet", "weather_daily", weather
    )
    return {"weather": weather_path, "warehouse": warehouse.root, "today": day(30)}


def collect_analytical_rows(warehouse, *columns):
    df = read_warehouse_table(warehouse, catalog.WEATHER_ENERGY)
    return sorted(rows.collect_tuples(df, "region", "date", *columns))


def test_quarantine_preserves_all_columns(warehouse, tmp_path):
    records = [observation(), observation("B", temp_min=101, snowfall=4)]
    weather_path = rows.write_landing_file(
        tmp_path / "weather.parquet", "weather_daily", records
    )
    run("quarantine-weather", weather=weather_path, warehouse=warehouse.root)
    quarantine_df = read_warehouse_table(warehouse, catalog.WEATHER_QUARANTINE)
    actual = rows.collect_tuples(quarantine_df, "station", "snowfall", "failed_rules")
    assert actual == [("B", 4, "temp_max_gte_min")]


def test_cli_runs_stream_and_reads_its_output(spark, tmp_path):
    Path(tmp_path, "in").mkdir()
    rows.write_landing_file(
        tmp_path / "in/1.parquet",
        "weather_daily",
        [observation(), observation(date=day(99_999))],
    )
    run("stream", "latest-conditions", source=tmp_path / "in", target=tmp_path / "out")
    run(
        "read-stream",
        "latest-conditions",
        target=tmp_path / "out",
        output=tmp_path / "now",
    )
    assert rows.values(spark.read.parquet(str(tmp_path / "now")), "date") == [day(0)]


def test_reads_observations_from_catalog_table(spark, warehouse):
    source_df = rows.make_df(spark, "weather_daily", [observation(temp_min=101)])
    source_df = source_df.withColumn("temp_max", F.lit(100)).withColumn(
        "wind speed", F.lit(3)
    )
    source_df.createOrReplaceTempView("shared_observations")
    run(
        "quarantine-weather",
        weather="table:shared_observations",
        warehouse=warehouse.root,
    )
    quarantine_df = read_warehouse_table(warehouse, catalog.WEATHER_QUARANTINE).select(
        "temp_max", "wind speed"
    )
    assert quarantine_df.dtypes == [("temp_max", "double"), ("wind speed", "int")]
    assert rows.collect_tuples(quarantine_df) == [(100, 3)]


def test_ingests_demand_from_saved_json_responses(warehouse, tmp_path):
    responses = {
        "PJM/1.json": body([report()]),
        "PJM/2.json": body([report()]),
        "TVA/1.json": "{\n",
    }
    for name, text in responses.items():
        Path(tmp_path, "answers", name).parent.mkdir(parents=True, exist_ok=True)
        Path(tmp_path, "answers", name).write_text(text)
    run("ingest-demand", pages=f"json:{tmp_path}/answers", warehouse=warehouse.root)
    assert read_warehouse_table(warehouse, catalog.BRONZE_DEMAND).count() == 2
    assert rows.values(
        warehouse.report("demand_page_failures").read(), "region_code"
    ) == ["TVA"]
