"""Test every operator on nulls, blank and long texts, duplicates, name collisions and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.llm.texts import SCHEMA, generate_text
from thermoload.llm import (
    decontamination,
    fingerprints,
    language,
    licenses,
    line_templates,
    mixing,
    near_duplicates,
    scoring,
    sharding,
    substrings,
)

LONG_TEXT_WORD_COUNT = 120_000
BENCHMARK_TEXT = generate_text(20, "item")
DUPLICATE_TEXT = generate_text(50, "twice")
LONG_TEXT = f"{generate_text(LONG_TEXT_WORD_COUNT - 23, 'long')}\nAll rights reserved.\n{BENCHMARK_TEXT}"
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "aa", "web"),
    (3, " \t\n\r ", "aa", ""),
    (4, DUPLICATE_TEXT, "aa", "web"),
    (4, DUPLICATE_TEXT, "aa", "web"),
    (4, generate_text(40, "same id"), "aa", None),
    (None, generate_text(40, "no id"), None, "web"),
    (None, None, "aa", None),
    (-(2**63), "a\x00b \U0001f600 İẞ", "aa", "web"),
    (9, LONG_TEXT, "aa", "web"),
]
# Column names that the operators use internally, and names that need quoting.
PASSTHROUGH_COLUMNS = [
    *"id text_hash _id __id _fields row _row key pos col count cut numbers node first".split(),
    *"component lone_anchors stretch _turn word ids learns lines a.b".split(),
    "two words",
]


def contamination(docs):
    items = [
        (1, BENCHMARK_TEXT),
        (1, BENCHMARK_TEXT),
        (None, BENCHMARK_TEXT),
        (2, None),
        (3, ""),
    ]
    benchmark = rows.table(docs.sparkSession, "item_id bigint, text string", items)
    return decontamination.find_contamination(docs, benchmark)


# Each case holds an operator, an output column, and a SQL expression with its expected values
# for null text, DUPLICATE_TEXT and LONG_TEXT.
CASES = {
    "fingerprints": (
        fingerprints.add_fingerprints,
        "fingerprint",
        ("fingerprint = '3::'", True, False, False),
    ),
    "substrings": (
        substrings.remove_repeated_passages,
        "n_removed",
        ("n_removed", 0, 50, 0),
    ),
    "licenses": (licenses.scan_licenses, "licenses", ("size(licenses)", 0, 0, 1)),
    "mixing": (
        lambda docs: mixing.plan_mix(docs, {"web": 1, None: 1}),
        "size",
        ("size * sign(copies)", 0, 50, LONG_TEXT_WORD_COUNT),
    ),
    "lines": (line_templates.drop_template_lines, "n_lines", ("n_lines", 0, 1, 3)),
    "scoring": (
        scoring.score_documents,
        "score",
        ("n_tokens", 1, 51, LONG_TEXT_WORD_COUNT + 1),
    ),
    "near": (
        near_duplicates.find_near_duplicates,
        "kept",
        ("if(kept, least(n_shingles, 100000), -1)", 0, 46, 100_000),
    ),
    "sharding": (
        lambda docs: sharding.assign_shards(docs, 1),
        "slot",
        ("shard", 0, 0, 0),
    ),
    "language": (
        lambda docs: language.identify_languages(
            docs, language.train_language_model(docs)
        ),
        "score",
        ("lang_pred", "und", "aa", "aa"),
    ),
    "contamination": (contamination, "overlaps", ("size(overlaps)", 0, 0, 2)),
}


def count_document_rows(table):
    return Counter(
        zip(*table.select(["doc_id", "text", "lang", "source"]).to_pydict().values())
    )


@pytest.mark.parametrize("name", CASES)
def test_handles_edge_case_rows_and_preserves_passthrough_columns(spark, name):
    operator, output_column, (metric_expr, *expected) = CASES[name]
    extra_columns = {
        column: F.lit("mine")
        for column in (*PASSTHROUGH_COLUMNS, output_column.upper())
    }
    docs = rows.table(spark, SCHEMA, EDGE_CASE_ROWS).withColumns(extra_columns)
    result = operator(docs).withColumn("measured", F.expr(metric_expr)).toArrow()

    assert count_document_rows(result) == Counter(EDGE_CASE_ROWS)
    assert all(
        set(result[column].to_pylist()) == {"mine"} for column in PASSTHROUGH_COLUMNS
    )
    assert [column.lower() for column in result.column_names].count(output_column) == 1
    assert not any(
        value in ("mine", None) for value in result[output_column].to_pylist()
    )
    text_metrics = list(zip(result["text"].to_pylist(), result["measured"].to_pylist()))
    for text, value in zip(
        (None, DUPLICATE_TEXT, LONG_TEXT, ""), (*expected, expected[0])
    ):
        assert {metric for row_text, metric in text_metrics if row_text == text} == {
            value
        }


@pytest.mark.parametrize("name", CASES)
def test_empty_input_returns_empty_output(spark, name):
    operator, output_column, _ = CASES[name]
    result = operator(rows.table(spark, SCHEMA, []))
    assert output_column in result.columns and result.collect() == []
