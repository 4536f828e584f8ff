"""Exact corpus word counts, shuffled as packed partial counts instead of one row per word.

Words are hash-partitioned into buckets. Each batch of texts emits one row per bucket, holding its
words and their partial counts. Spark partitions and sorts these rows by bucket, and each task
merges them as a stream, holding at most one input batch and one bucket's distinct words in memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from thermoload.llm.batches import BATCH_BYTES, flat_map, pack, unpack
from thermoload.llm.corpus import get_shuffle_partitions
from thermoload.llm.subwords import join_words, dictionary_encode_words
from thermoload.llm.tokens import prefix_sums, sequence_hashes

FEWEST_BUCKETS = 1024
BUCKETS_PER_PARTITION = 4

PARTIAL_COUNTS_SCHEMA = "bucket int, words string, counts binary"


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = np.frombuffer(
        join_words(words, [0, len(words)])[0].as_buffer(), np.uint8
    )
    offsets = prefix_sums(pc.binary_length(words).to_numpy() + 1)
    return sequence_hashes(
        np.append(word_bytes, np.uint8(0)), offsets[:-1], offsets[1:] - 1
    )


def _count_words_by_bucket(buckets: int, texts: pa.Array) -> Sequence:
    dictionary, word_indices, _ = dictionary_encode_words(texts)
    bucket_ids = (_hash_words(dictionary) % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_sizes = np.bincount(bucket_ids)
    offsets = prefix_sums(bucket_sizes[bucket_sizes > 0])
    counts = np.bincount(word_indices).astype(np.uint32)
    return (
        np.flatnonzero(bucket_sizes),
        join_words(dictionary.take(order), offsets),
        pack(counts[order], offsets),
    )


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts for each word. The input must be sorted by bucket."""
    pending = []
    for batch in batches:
        counts, sizes = unpack(batch["counts"], np.uint32)
        batch_columns = {
            "word": pc.split_pattern(batch["words"], " ").flatten(),
            "count": counts.astype(np.int64),
            "bucket": np.repeat(batch["bucket"].to_numpy(), sizes),
        }
        partial_counts = pa.concat_tables([*pending, pa.table(batch_columns)])
        by_word = partial_counts.group_by("word", use_threads=False)
        totals = by_word.aggregate([("count", "sum"), ("bucket", "max")])
        totals = totals.select(["word", "count_sum", "bucket_max"]).rename_columns(
            list(batch_columns)
        )
        in_last_bucket = pc.equal(totals["bucket"], batch["bucket"][-1])
        yield from totals.filter(pc.invert(in_last_bucket)).drop_columns(
            "bucket"
        ).to_batches()
        pending = [totals.filter(in_last_bucket)]
    for totals in pending:
        yield from totals.drop_columns("bucket").to_batches()


def count_words(texts: DataFrame) -> DataFrame:
    """Count each word in a non-null text column, tokenized by :func:`dictionary_encode_words`."""
    buckets = max(FEWEST_BUCKETS, BUCKETS_PER_PARTITION * get_shuffle_partitions(texts))
    partial_counts = flat_map(
        texts,
        partial(_count_words_by_bucket, buckets),
        PARTIAL_COUNTS_SCHEMA,
        BATCH_BYTES,
    )
    sorted_counts = partial_counts.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_counts.mapInArrow(_merge_partial_counts, "word string, count bigint")
