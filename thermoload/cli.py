"""Load, maintain and query daily weather and electricity demand tables."""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from thermoload.jobs import incremental, ingest, merges, refresh, reports, training
from thermoload.operators.settings import MarketSettings, markets_of
from thermoload.plans.registry import all_queries
from thermoload.runtime.session import cluster_session
from thermoload.sinks.tables import MissingTableError, StoredTable
from thermoload.sinks.warehouse import DEFAULT_LAYOUT, GOLD, LAYERS, LAYOUTS, Warehouse
from thermoload.sources.landing import read_input, stream_input
from thermoload.streaming.demand import NewestDemand
from thermoload.streaming.markets import (
    ForecastOutlook,
    RegionalWeather,
    WeatherDemandJoin,
)
from thermoload.streaming.observations import (
    CleanUpdates,
    ExtremeSpells,
    LatestConditions,
)

Command = Callable[[SparkSession, argparse.Namespace], None]

# Maps each streaming job name to its class and input landing tables.
STREAMS = {
    "clean-updates": (CleanUpdates, ["weather_updates"]),
    "newest-demand": (NewestDemand, ["demand_pages"]),
    "regional-weather": (RegionalWeather, ["weather_daily"]),
    "weather-demand-join": (WeatherDemandJoin, ["weather_daily", "demand_rows"]),
    "latest-conditions": (LatestConditions, ["weather_daily"]),
    "extreme-spells": (ExtremeSpells, ["weather_daily"]),
    "forecast-outlook": (ForecastOutlook, ["weather_forecasts"]),
}

DATE = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
ARGUMENTS = {
    "--weather": {"required": True, "help": "the shared station observations"},
    "--updates": {"required": True, "help": "changes to the observations"},
    "--pages": {"required": True, "help": "landed answers of the demand service"},
    "--rows": {"required": True, "help": "landed flat text rows of the demand service"},
    "--warehouse": {
        "required": True,
        "help": "root folder of the bronze, silver and gold tables",
    },
    "--namespace": {
        "default": "thermoload",
        "help": "prefix of the three catalog namespaces",
    },
    "--layout": {
        "choices": LAYOUTS,
        "default": DEFAULT_LAYOUT,
        "help": "partitions of new tables",
    },
    "--markets": {
        "help": "table of market boxes, such as the output of region_boundary_tuning"
    },
    "--since": {**DATE, "help": "first day of the markets' tables"},
    "--base-c": {"type": float, "help": "base temperature of the degree days"},
    "--min-stations": {
        "type": int,
        "help": "distinct stations that a joined day needs",
    },
    "--bronze-demand": {"help": "bronze demand table, if not the warehouse's own"},
    "--table": {"required": True, "help": "folder of a stored table"},
    "--target": {"required": True, "help": "folder to write to"},
    "--today": {**DATE, "help": "reporting date; by default the current UTC date"},
    "--load-id": {"required": True, "help": "name of this load; repeat it to resume"},
    "--last-layer": {
        "choices": LAYERS,
        "default": GOLD,
        "help": "stop after this layer",
    },
    "--respondent": {"required": True, "help": "region code"},
    "--start": {**DATE, "required": True, "help": "first day"},
    "--end": {**DATE, "required": True, "help": "last day"},
    "--year": {"type": int, "required": True, "help": "year to train on"},
    "--models": {"required": True, "help": "target folder of train-forecaster"},
    "--source": {
        "required": True,
        "nargs": "+",
        "help": "landing folders, weather first",
    },
    "--interval": {
        "help": "keep running, such as '5 minutes'; by default end when caught up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files to take into one micro-batch",
    },
    "--data-dir": {
        "required": True,
        "help": "landing folder with <table>.parquet inputs",
    },
    "--output": {
        "help": "new folder to store the result in, instead of showing its start"
    },
    "job": {"choices": STREAMS},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "%(choices)s",
    },
}
WAREHOUSE_ARGS = ("--warehouse", "--namespace", "--layout")
SETTINGS_ARGS = ("--markets", "--since", "--base-c", "--min-stations")

_commands: dict[Command, Sequence[str]] = {}


def command(*arg_names: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand that accepts the named ``ARGUMENTS``."""

    def register(handler: Command) -> Command:
        _commands[handler] = arg_names
        return handler

    return register


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace, args.layout)


def _resolve_settings(spark: SparkSession, args: argparse.Namespace) -> MarketSettings:
    """Apply CLI overrides to the warehouse's stored settings, falling back to the defaults."""
    cli_values = {
        name: getattr(args, name) for name in ("since", "base_c", "min_stations")
    }
    cli_values["markets"] = args.markets and markets_of(
        spark.read.parquet(args.markets)
    )
    has_warehouse = hasattr(args, "warehouse")
    base_settings = (
        refresh.stored_settings(_get_warehouse(spark, args))
        if has_warehouse
        else MarketSettings()
    )
    overrides = {name: value for name, value in cli_values.items() if value is not None}
    return dataclasses.replace(base_settings, **overrides)


def _read_updates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_input(spark, args.updates, "weather_updates")


def _read_pages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_input(spark, args.pages, "demand_pages")


def _resolve_today(args: argparse.Namespace) -> dt.date:
    return args.today or dt.datetime.now(dt.timezone.utc).date()


def _show(title: str, rows: DataFrame, count: int = 50) -> None:
    print(title)
    rows.show(count, truncate=40)


def _write_or_show(args: argparse.Namespace, title: str, rows: DataFrame) -> None:
    if args.output:
        StoredTable(rows.sparkSession, args.output).create(rows)
    else:
        _show(title, rows)


@command("--pages", *WAREHOUSE_ARGS)
def ingest_demand(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite bronze demand with the landed API pages and verify the load."""
    load = ingest.ingest_demand_pages(_get_warehouse(spark, args), args.pages)
    _show(f"Stored {load.row_count} rows:", load.table.read(), ingest.PREVIEW_ROWS)
    _show("Unusable pages:", load.failed_pages.orderBy("region_code", "cause"))
    _show("Stored rows by region:", load.verification.orderBy("region_name"))


@command("--rows", *WAREHOUSE_ARGS)
def ingest_demand_rows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite bronze demand with the landed flat rows."""
    ingest.ingest_demand_rows(_get_warehouse(spark, args), args.rows)


@command("--pages", "--target", "--respondent", "--start", "--end")
def snapshot_demand(spark: SparkSession, args: argparse.Namespace) -> None:
    """Snapshot one region's raw demand rows to a new table."""
    ingest.snapshot_demand(
        spark, args.pages, args.target, args.respondent, args.start, args.end
    )


@command("--weather", *WAREHOUSE_ARGS, "--today")
def refresh_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the four weather tables."""
    warehouse = _get_warehouse(spark, args)
    refresh.refresh_weather(warehouse, args.weather, _resolve_today(args))
    _show("Stored tables:", refresh.describe_tables(warehouse, refresh.WEATHER_TABLES))


@command("--weather", *WAREHOUSE_ARGS, *SETTINGS_ARGS, "--bronze-demand", "--today")
def refresh_weather_energy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all eight tables from the observations and bronze demand."""
    warehouse = _get_warehouse(spark, args)
    today = _resolve_today(args)
    settings = _resolve_settings(spark, args)
    refresh.refresh_weather_energy(
        warehouse, args.weather, today, args.bronze_demand, settings
    )
    _show(
        "Stored tables:",
        refresh.describe_tables(warehouse, refresh.WEATHER_ENERGY_TABLES),
    )


@command(*WAREHOUSE_ARGS, *SETTINGS_ARGS, "--today")
def refresh_from_bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild silver and gold from the stored bronze tables after merges."""
    refresh.refresh_from_bronze(
        _get_warehouse(spark, args),
        _resolve_today(args),
        _resolve_settings(spark, args),
    )


@command(*WAREHOUSE_ARGS, *SETTINGS_ARGS)
def reconfigure_markets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the regional and analytical tables with new market settings."""
    refresh.reconfigure_markets(
        _get_warehouse(spark, args), _resolve_settings(spark, args)
    )


@command("--updates", "--pages", *WAREHOUSE_ARGS, "--today")
def refresh_incrementally(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally apply weather corrections and newly fetched demand to all stored tables."""
    changes = _read_updates(spark, args), _read_pages(spark, args)
    incremental.refresh_incrementally(
        _get_warehouse(spark, args), *changes, _resolve_today(args)
    )


@command(
    "--weather",
    "--pages",
    *WAREHOUSE_ARGS,
    *SETTINGS_ARGS,
    "--load-id",
    "--last-layer",
    "--today",
)
def full_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume a full load from landed pages and observations to the gold layer."""
    warehouse = _get_warehouse(spark, args)
    settings = _resolve_settings(spark, args)
    sources = args.weather, args.pages
    refresh.full_load(
        warehouse,
        *sources,
        _resolve_today(args),
        args.load_id,
        args.last_layer,
        settings,
    )


@command("--weather", *WAREHOUSE_ARGS)
def quarantine_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine observations that fail validation, with their rejection reasons."""
    ingest.quarantine_weather(_get_warehouse(spark, args), args.weather)


@command("--updates", *WAREHOUSE_ARGS)
def merge_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge late-arriving observations, corrections and deletes into bronze weather."""
    merges.merge_weather_updates(
        _get_warehouse(spark, args), _read_updates(spark, args)
    )


@command("--pages", *WAREHOUSE_ARGS)
def merge_demand(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge newly fetched pages into bronze demand."""
    merges.merge_demand_pages(_get_warehouse(spark, args), _read_pages(spark, args))


@command("--weather", "--updates", *WAREHOUSE_ARGS)
def update_monthly_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the station-months affected by the updates."""
    weather_df = read_input(spark, args.weather, "weather_daily")
    merges.update_monthly_summary(
        _get_warehouse(spark, args), weather_df, _read_updates(spark, args)
    )


@command("--table", "--target")
def publish_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the ten standard reports from the analytical table."""
    reports.publish_reports(spark, args.table, args.target)
    _show("Published reports:", reports.describe_reports(spark, args.target))


@command("--table", "--year", "--target")
def train_forecaster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the demand forecaster on one year of the analytical table and evaluate on the next."""
    analytical_df = reports.read_analytical_table(spark, args.table)
    result = training.train_forecaster(analytical_df, args.year, args.target)
    _show("Held-out errors:", result.report_errors().orderBy("region"))
    print(
        f"Held-out area under the ROC curve of the peak warnings: {result.report_peak_auc()}"
    )


@command("--table", "--models", "--start", "--target")
def predict_demand(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a trained forecaster to the analytical table from the start date onward."""
    analytical_df = reports.read_analytical_table(spark, args.table)
    predictions_df = training.predict_with_stored_models(
        analytical_df, args.models, args.start
    )
    StoredTable(spark, f"{args.target}/predictions").replace(predictions_df)


@command(
    "job", "--source", "--target", "--interval", "--files-per-batch", *SETTINGS_ARGS
)
def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job_cls, tables = STREAMS[args.job]
    if len(args.source) != len(tables):
        sys.exit(
            f"{args.job} needs one --source folder for each of: {', '.join(tables)}"
        )
    sources = (
        stream_input(spark, path, table, args.files_per_batch)
        for path, table in zip(args.source, tables)
    )
    accepts_settings = "settings" in inspect.signature(job_cls).parameters
    kwargs = {"settings": _resolve_settings(spark, args)} if accepts_settings else {}
    job_cls(spark, args.target, **kwargs).start(
        *sources, interval=args.interval
    ).awaitTermination()


@command("job", "--target", "--output")
def read_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or export the current output table of a streaming job."""
    _write_or_show(
        args, "Current rows:", STREAMS[args.job][0](spark, args.target).read()
    )


@command("query", "--data-dir", "--output", "--today")
def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a registered query against a landing directory."""
    query_fn = all_queries()[args.query]
    kwargs = (
        {"today": _resolve_today(args)}
        if "today" in inspect.signature(query_fn).parameters
        else {}
    )
    _write_or_show(
        args, inspect.getdoc(query_fn), query_fn(spark, args.data_dir, **kwargs)
    )


@command("--table")
def preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the row count and the first rows of a stored table."""
    df = StoredTable(spark, args.table).read()
    _show(f"{df.count()} rows:", df, ingest.PREVIEW_ROWS)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="thermoload", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arg_names in _commands.items():
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("thermoload").setLevel(logging.INFO)
    try:
        args.run(cluster_session(f"thermoload {args.run.__name__}"), args)
    except MissingTableError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
