"""Tests for bucketed word counting. All texts are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.texts import corpus, generate_unique_words, generate_text, split_words
from thermoload.llm import vocabulary
from thermoload.llm.subwords import END


@pytest.mark.parametrize("rows_per_batch", [1, 3, 10_000])
def test_word_counts_are_exact_when_buckets_span_arrow_batches(
    spark, setting, monkeypatch, rows_per_batch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    monkeypatch.setattr(vocabulary, "FEWEST_BUCKETS", 1)
    texts = [
        "",
        " \t",
        "a\x00 a b a\n",
        *(generate_text(200, seed, "cc") for seed in range(12)),
    ]
    expected = Counter(word for text in texts for word in [*split_words(text), END])
    actual = vocabulary.count_words(corpus(spark, texts).select("text")).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_batch_emits_one_row_per_bucket_and_distributes_words_evenly():
    buckets, words, _ = vocabulary._count_words_by_bucket(
        16, pa.array([" ".join(generate_unique_words(16_000, seed=0))])
    )
    assert list(buckets) == list(range(16))
    assert all(
        850 < len(bucket_words.split(" ")) < 1150 for bucket_words in words.to_pylist()
    )
