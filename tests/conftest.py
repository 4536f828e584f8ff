"""Shared fixtures. The ``TEST_DATA_DIR`` environment variable must point to the sample tables."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import odd_rows, rows
from thermoload.runtime.scratch import CHECKPOINT_SETTING
from thermoload.runtime.session import create_local_session
from thermoload.sources.schemas import LANDING_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = create_local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(samples) -> str:
    """Return the path to the smallest sample dataset, for end-to-end job tests."""
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def landing(spark, samples, tmp_path_factory) -> str:
    """Build a landing directory from the medium sample dataset plus handwritten edge-case rows."""
    landing_dir = tmp_path_factory.mktemp("landing")
    for name, schema in LANDING_SCHEMAS.items():
        sample = pq.read_table(samples / "sf0.01" / f"{name}.parquet")
        edge_cases = rows.arrow(odd_rows.ROWS_BY_TABLE.get(name, []), schema)
        pq.write_table(
            pa.concat_tables([sample.cast(edge_cases.schema), edge_cases]),
            landing_dir / f"{name}.parquet",
        )
    return str(landing_dir)


@pytest.fixture(scope="session")
def duck(landing):
    """Return a DuckDB connection with the ``landing`` tables registered as views."""
    connection = duckdb.connect()
    for name in LANDING_SCHEMAS:
        connection.read_parquet(f"{landing}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark setting for the duration of the test."""
    original_values = {}

    def override_setting(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield override_setting
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
