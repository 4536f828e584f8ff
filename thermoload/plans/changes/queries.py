"""Each merge query writes a scratch table, merges the landed changes and returns the result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.functions.dates import utc_date
from thermoload.jobs import catalog
from thermoload.operators.cleaning import without_audit_columns
from thermoload.plans import layers
from thermoload.plans.layers import TODAY, create_scratch_warehouse
from thermoload.runtime.scratch import materialize
from thermoload.sources.landing import landed_path, read_landed
from thermoload.sources.schemas import WEATHER_COLUMNS
