"""Tests for skew handling: heavily duplicated rows are spread across multiple tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.llm.texts import SCHEMA
from thermoload.llm import corpus
from thermoload.llm.crowds import salt_hot_keys
from thermoload.llm.scoring import TrainingSchedule, score_documents
from thermoload.operators.joins import BROADCAST_LIMIT_SETTING, LookupTable
from thermoload.runtime.scratch import materialize

RECORDS = [(n, f"text {n}", "aa", "web") for n in range(100)] + [
    (None, "same", None, None)
] * 800


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(rows.table(spark, SCHEMA, RECORDS).repartition(8))


def test_salted_hashes_are_distinct_and_independent_of_partitioning(spark):
    df = spark.range(300).selectExpr("id", "if(id < 200, id % 2, id div 2) AS hash")
    hot_keys = LookupTable.of(spark.range(2).toDF("hash"))
    hashes, repartitioned_hashes = (
        dict(
            rows.collect_tuples(
                salt_hot_keys(df.repartition(num_partitions), hot_keys), "id", "hash"
            )
        )
        for num_partitions in (1, 7)
    )
    assert len({hashes[n] for n in range(200)}) == 200
    assert [hashes[n] for n in range(200, 300)] == [n // 2 for n in range(200, 300)]
    assert sorted(hashes.values()) == sorted(repartitioned_hashes.values())


def test_joins_spread_hot_key_across_partitions(docs, setting, monkeypatch):
    monkeypatch.setattr(corpus, "COPIES_PER_TASK", 100)
    setting(BROADCAST_LIMIT_SETTING, 1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", "false")
    docs = docs.withColumns({"_salt": F.lit("mine"), "_key": F.lit("mine")})
    texts = corpus.select_keyed_texts(docs)
    results = texts.select(*corpus.KEY, F.length("text").alias("length")).distinct()

    enriched_rows = (
        corpus.attach_results(docs, results)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = Counter((*record, "mine", "mine", len(record[1])) for record in RECORDS)
    assert Counter(row[:-1] for row in enriched_rows) == expected
    assert max(Counter(row.task for row in enriched_rows).values()) < 500

    hot_key_df = results.filter("length = 4")
    assert corpus.only(docs, hot_key_df).count() == 800
    assert corpus.exclude_keys(docs, hot_key_df).count() == 100
    joined_df = corpus.join_texts(texts, hot_key_df).select(
        F.spark_partition_id().alias("task")
    )
    rows_per_task = Counter(rows.values(joined_df, "task"))
    assert rows_per_task.total() == 800 and max(rows_per_task.values()) < 500


def test_duplicates_all_count_in_training_and_get_same_score(docs):
    scored_rows = score_documents(
        docs, schedule=TrainingSchedule(tokens_per_shard=400)
    ).collect()
    assert len(scored_rows) == 900 and {row.train_tokens for row in scored_rows} == {
        100 * 3 + 800 * 2
    }
    (duplicate_score,) = {row.score for row in scored_rows if row.doc_id is None}
    assert all(
        row.score < duplicate_score for row in scored_rows if row.doc_id is not None
    )
