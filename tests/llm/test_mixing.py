"""Tests for source mixing: target sizes, full epochs, weighted sampling and determinism."""

import random
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from tests import rows
from tests.llm.texts import SCHEMA, collect_sorted_by_id, corpus, get_physical_plan
from thermoload.llm.mixing import (
    mix_sources,
    plan_mix,
    assign_cyclic_weights,
    allocate_source_budgets,
)


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 800, None: 90, "empty": 0, "unwanted": 50}
    weights = {"a": 5, "b": 2, "c": 1, None: 1, "empty": 5}
    expected = {"a": 30, "b": 300, "c": 400, None: 270, "empty": 0, "unwanted": 0}
    assert allocate_source_budgets(sizes, weights, 1000, 3) == expected
    assert allocate_source_budgets({"a": 9, "b": 9}, {"a": 2, "b": 1}, 10, 3)[
        "b"
    ] == Fraction(10, 3)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "\U0001f600", "￮", "B", "b"]
    docs = rows.table(spark, SCHEMA, [(0, "", "aa", source) for source in sources])
    expected = {"B": 5, "b": 2, "￮": 1, "\U0001f600": 5, None: 2}
    assert assign_cyclic_weights(docs, (5, 2, 1)) == expected


def test_sources_meet_targets_with_full_epochs_first_regardless_of_partitioning(
    spark, setting
):
    rng = random.Random(0)
    sources = ["hot"] * 900 + ["middle"] * 300 + [None] * 200 + ["tiny"] * 5
    records = [
        (n, "w " * rng.randint(1, 40), "aa", name) for n, name in enumerate(sources)
    ]
    docs = rows.table(spark, SCHEMA, records)
    weights = {"hot": 1, "middle": 2, None: 1, "tiny": 5}
    result = plan_mix(docs, weights)
    assert "Exchange hashpartitioning" not in get_physical_plan(result)

    actual = collect_sorted_by_id(result, "source", "size", "copies", "target")
    for source, expected_copies in {
        "hot": {0, 1},
        "middle": {2, 3},
        None: {1, 2},
        "tiny": {3},
    }.items():
        source_rows = [row for row in actual if row[0] == source]
        assert {row[2] for row in source_rows} == expected_copies
        assert (
            abs(
                sum(size * count for _, size, count, _ in source_rows)
                - source_rows[0][3]
            )
            <= 20
        )

    setting("spark.sql.shuffle.partitions", 1)
    assert collect_sorted_by_id(plan_mix(docs.repartition(3), weights), "copies") == [
        row[2] for row in actual
    ]


def test_samples_documents_in_proportion_to_quality(spark):
    docs = corpus(spark, ["word"] * 12_000)
    quality = F.expr("array(3D, 1D, NULL, -1D, double('nan'), 0D)[doc_id % 6]")
    mixed_df = mix_sources(docs, {"web": 1}, budget=400, quality=quality)
    counts = Counter(doc_id % 6 for doc_id in rows.values(mixed_df, "doc_id"))
    assert (
        counts[0] + counts[1] == counts.total() == 400
        and 2.2 < counts[0] / counts[1] < 3.8
    )


def test_upsampling_preserves_rows_and_adds_optional_epoch_column(spark):
    docs = corpus(spark, ["a b", None]).withColumn("size", F.lit("mine"))
    mixed_df = mix_sources(docs, {"web": 1}, epoch_column="epoch", budget=99)
    assert rows.collect_tuples(mixed_df) == [
        (0, "a b", "aa", "web", "mine", epoch) for epoch in range(3)
    ]
