"""Parse raw responses from the paginated demand API into rows.

The expected body is ``{"response": {"total": N, "data": [{...}, ...]}}``. A page is *valid* if it
has status 200 and its body is one complete JSON document in which ``response.data`` is an array.
Invalid pages produce no rows and never fail a job; the reports here summarize the missing data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoload.functions.evaluation import evaluate_once
from thermoload.functions.parsing import parse_count
from thermoload.operators.joins import lookup_join
from thermoload.sources.schemas import API_FIELDS

HTTP_OK = 200

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# Matches a numeric JSON field. The quote can't be inside a string because it isn't escaped.
NUMERIC_FIELD_PATTERN = (
    r'(\w"\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}])'
)


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read API responses saved at ``<folder>/<region code>/*.json`` as pages.

    The files carry no request metadata, so each is treated as a separate successful fetch made at
    the file's modification time.
    """
    return spark.read.text(f"{folder}/*/*.json", wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS page_id",
        "xxhash64(_metadata.file_path) AS fetch_id",
        "split_part(_metadata.file_path, '/', -2) AS region_code",
        "0 AS page_offset",
        "_metadata.file_modification_time AS fetched_at",
        f"{HTTP_OK} AS http_status",
        "value AS body",
    )


def _parse_response(body: Column, element_type: str) -> Column:
    """Parse a body's ``response``, returning null unless ``data`` is an array of ``element_type``.

    Spark ignores anything after the first JSON value, so the body is wrapped in an array between
    two sentinels. These hold its own hash (the ``seal`` column), which the body cannot contain. The
    array parses to exactly those three elements only if the body is one complete JSON value.
    """
    part_type = f"struct<seal: string, response: struct<total: string, data: array<{element_type}>>>"
    sentinel = F.concat(F.lit('{"seal":"'), "seal", F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"parts":['),
        sentinel,
        F.lit(","),
        body,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    validated = F.filter(
        F.array(
            F.from_json(
                wrapped, f"parts array<{part_type}>, damage string", STRICT_JSON_OPTIONS
            )
        ),
        lambda parsed: parsed["damage"].isNull()
        & (F.array_size(parsed["parts"]) == 3)
        & (F.get(parsed["parts"], 0)["seal"] == F.col("seal"))
        & (F.get(parsed["parts"], 2)["seal"] == F.col("seal"))
        & F.get(parsed["parts"], 1)["response"]["data"].isNotNull(),
    )
    return F.get(F.get(validated, 0)["parts"], 1)["response"]


def _parse_mixed_response(body: Column, object_type: str) -> Column:
    """Like :func:`_parse_response`, for the rare array that mixes objects with other values."""

    def extract_objects(response: Column) -> Column:
        json_strings = F.filter(response["data"], lambda text: text.startswith("{"))
        objects = F.transform(json_strings, lambda text: F.from_json(text, object_type))
        parsed_response = F.struct(
            response["total"].alias("total"), objects.alias("data")
        )
        return F.when(response.isNotNull(), parsed_response)

    return F.get(
        F.transform(F.array(_parse_response(body, "string")), extract_objects), 0
    )


def parse_pages(pages_df: DataFrame, fields: Sequence[str] = API_FIELDS) -> DataFrame:
    """Replace ``body`` with the reported ``total`` and ``objects``, both null for invalid pages.

    All fields are read as strings. Numbers are quoted first so that 1.50 isn't normalized to 1.5.
    """
    body = F.regexp_replace("body", NUMERIC_FIELD_PATTERN, '$1"$2"')
    object_type = f"struct<{', '.join(f'`{field}`: string' for field in fields)}>"
    response = F.when(
        F.col("http_status") == HTTP_OK,
        F.coalesce(
            _parse_response(body, object_type), _parse_mixed_response(body, object_type)
        ),
    )
    parsed_df = pages_df.withColumn("seal", F.md5("body")).withColumn(
        "response", evaluate_once(response)
    )
    return parsed_df.withColumns(
        {
            "total": parse_count("response.total"),
            "objects": F.array_compact("response.data"),
        }
    ).drop("body", "seal", "response")


def deduplicate_valid_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid page for each fetch and offset.

    The few duplicate keys are found first to avoid shuffling the objects. ``parsed_df`` is read
    twice, so it should be materialized.
    """
    key_columns = ["fetch_id", "page_offset"]
    valid_df = parsed_df.filter("objects IS NOT NULL")
    duplicates_df = (
        valid_df.groupBy(*key_columns)
        .agg(F.count("*").alias("landings"), F.max("page_id").alias("last_page_id"))
        .filter("landings > 1")
    )
    joined_df = lookup_join(valid_df, duplicates_df, key_columns, "left")
    return joined_df.filter("last_page_id IS NULL OR page_id = last_page_id").select(
        *parsed_df.columns
    )


def explode_pages(parsed_df: DataFrame, *page_columns: str) -> DataFrame:
    """Explode objects into rows of strings plus ``page_columns``, with ``_`` for ``-`` in names."""
    exploded_df = parsed_df.select(*page_columns, F.inline("objects"))
    return exploded_df.toDF(*(name.replace("-", "_") for name in exploded_df.columns))


def summarize_page_failures(parsed_df: DataFrame) -> DataFrame:
    """Count invalid pages by requested region and cause, with the first page ID for debugging."""
    cause = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != HTTP_OK, "http_error")
        .otherwise("unreadable")
    )
    return (
        parsed_df.filter("objects IS NULL")
        .groupBy("region_code", cause.alias("cause"), "http_status")
        .agg(F.count("*").alias("pages"), F.min("page_id").alias("first_page_id"))
    )


def check_fetch_completeness(parsed_df: DataFrame) -> DataFrame:
    """Compare received and expected row counts for each fetch and region.

    Finding the latest page per offset requires a sort, so the object arrays are reduced to counts
    first.
    """
    key_columns = ["fetch_id", "page_offset", "region_code"]
    is_valid = F.col("objects").isNotNull()
    page_stats = F.struct("page_id", F.size("objects").alias("received"), "total")
    page_stats_df = parsed_df.select(
        *key_columns, F.when(is_valid, page_stats).alias("delivery")
    )
    offset_stats_df = page_stats_df.groupBy(*key_columns).agg(
        F.count("*").alias("landed"),
        F.count_if(F.isnull("delivery")).alias("failed"),
        F.max("delivery").alias("last"),
    )
    latest_page_id = F.max("last.page_id").over(
        Window.partitionBy("fetch_id", "page_offset")
    )
    return (
        offset_stats_df.withColumn(
            "counted", F.when(F.col("last.page_id") == latest_page_id, F.col("last"))
        )
        .groupBy("fetch_id", "region_code")
        .agg(
            F.sum("landed").alias("pages_landed"),
            F.sum("failed").alias("pages_failed"),
            F.coalesce(F.sum("counted.received"), F.lit(0)).alias("rows_received"),
            F.max("counted.total").alias("rows_expected"),
        )
        .withColumn("is_complete", F.expr("(rows_received >= rows_expected) IS TRUE"))
    )
