"""Builders for small test inputs. Columns a test doesn't specify get safe defaults."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermoload.operators.cleaning import clean_weather
from thermoload.sources import schemas

BASE_DATE = dt.date(2023, 1, 1)
BASE_TIMESTAMP = dt.datetime(2024, 11, 1, 12, tzinfo=dt.timezone.utc)


def day(offset: int) -> dt.date:
    return BASE_DATE + dt.timedelta(int(offset))


def hour(offset: float) -> dt.datetime:
    return BASE_TIMESTAMP + dt.timedelta(hours=offset)


def observation(
    station="A", date=BASE_DATE, temp_max=100, temp_min=0, **overrides
) -> dict:
    """Build a raw weather observation, located in the PJM market by default."""
    fields = {
        "station": station,
        "date": date,
        "temp_max": temp_max,
        "temp_min": temp_min,
    }
    return {"latitude": 40.0, "longitude": -78.0, **fields, **overrides}


def update(
    update_id, change_type="upsert", received_at=BASE_TIMESTAMP, **overrides
) -> dict:
    fields = {
        "update_id": update_id,
        "change_type": change_type,
        "received_at": received_at,
    }
    return {**observation(**overrides), **fields}


def forecast(station, target_date, issued_at, temp_max, temp_min, **overrides) -> dict:
    fields = observation(station, None, temp_max, temp_min, **overrides)
    return {**fields, "target_date": target_date, "issued_at": issued_at}


def report(period="2023-01-01", value="100", respondent="PJM", kind="D") -> dict:
    """Build a record as returned by the demand API."""
    return {"period": period, "value": value, "respondent": respondent, "type": kind}


def body(records, total=None) -> str:
    return json.dumps({"response": {"total": total or len(records), "data": records}})


def page(page_id, text, fetch_id=None, **overrides) -> dict:
    request = {
        "region_code": "PJM",
        "start_date": day(0),
        "end_date": day(364),
        "page_offset": 0,
    }
    response = {
        "page_length": 5000,
        "fetched_at": BASE_TIMESTAMP,
        "http_status": 200,
        "body": text,
    }
    return {
        "page_id": page_id,
        "fetch_id": fetch_id or page_id,
        **request,
        **response,
        **overrides,
    }


def box(box_id, lat_min, lat_max, lon_min, lon_max, priority=1) -> dict:
    bounds = {
        "lat_min": lat_min,
        "lat_max": lat_max,
        "lon_min": lon_min,
        "lon_max": lon_max,
    }
    return {
        "box_id": box_id,
        "region_code": f"U{box_id}",
        "priority": priority,
        **bounds,
    }


def joined_row(offset=0, demand_mwh=100.0, region="PJM", **overrides) -> dict:
    """Build a row of the joined weather-energy table."""
    weather = {"avg_temp_c": 10.0, "avg_temp_f": 50.0, "avg_precipitation_mm": 0.0}
    degree_days = {"heating_degree_days": 8.0, "cooling_degree_days": 0.0}
    fields = {"date": day(offset), "region": region, "demand_mwh": demand_mwh}
    return {**weather, **degree_days, **fields, **overrides}


def arrow(records: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, schema: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame from records. ``schema`` is a DDL string or a landing table name."""
    return spark.createDataFrame(
        arrow(records, schemas.LANDING_SCHEMAS.get(schema, schema))
    )


def table(spark, schema: str, data: list[tuple]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return make_df(spark, schema, [dict(zip(columns, row)) for row in data])


def silver(spark, observations: list[dict]) -> DataFrame:
    return clean_weather(make_df(spark, "weather_daily", observations))


def make_joined_df(spark, records: list[dict]) -> DataFrame:
    return make_df(spark, schemas.WEATHER_ENERGY_SCHEMA, records)


def write_landing_file(path, table_name: str, records: list[dict]) -> str:
    """Write records to a Parquet file using the landing table's schema and return the path."""
    pq.write_table(arrow(records, schemas.LANDING_SCHEMAS[table_name]), path)
    return str(path)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples without sorting, optionally keeping only the given columns."""
    return [
        tuple(row[name] for name in columns) if columns else tuple(row)
        for row in df.collect()
    ]


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_tuples(df, column)]
