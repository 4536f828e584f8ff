"""Score documents with a causal self-attention language model and a unigram baseline.

Both models train on every token of every training document. The network trains for one epoch using
local gradient descent with parameter averaging (McDonald, Hall and Mann 2010): the corpus is split
into phases of increasing size and each phase into shards, every shard trains a replica of the
current weights in its own task, and Spark averages the replicas. Phase and shard are assigned by
document hash, so the model doesn't depend on input partitioning.

The baseline's vocabulary grows with the corpus. The most frequent words are sent to every task and
the rest are looked up with a shuffle join, which keeps hot keys out of the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoload.llm.attention import Architecture, Network, Scorer
from thermoload.llm.batches import BATCH_BYTES, flat_map, pack, make_struct_udf, unpack
from thermoload.llm.corpus import (
    KEY,
    attach_results,
    key_columns,
    sanitized_text,
    expand_struct,
)
from thermoload.llm.crowds import salt_hot_keys
from thermoload.llm.frequencies import keep_most_frequent
from thermoload.llm.subwords import SubwordTokenizer, split_words
from thermoload.llm.tokens import prefix_sums
from thermoload.llm.vocabulary import count_words
from thermoload.operators.joins import LookupTable
from thermoload.runtime.scratch import materialize, releasing_shuffles

SMOOTHING = 0.5
MAX_FREQUENT_WORDS = 200_000
SCORING_BATCH_SIZE = 1280
MIN_BATCH_SIZE = 8
# Weights are quantized to multiples of this unit so that averaging ignores summation order.
WEIGHT_UNIT = 2.0**-20
# Replicas are shuffled in chunks of this many weights, and each chunk is summed independently.
WEIGHTS_PER_ROW = 1024
# Duplicate rows stay in one shard unless their total word count exceeds this fraction of a shard.
HOT_KEY_FRACTION = 0.1

ENCODED_SCHEMA = (
    "n_tokens bigint, frequent_logs double, rare_words array<string>, ids binary"
)
WEIGHTS_SCHEMA = "first bigint, units array<bigint>"


@dataclass(frozen=True)
class TrainingSchedule:
    """Phase, learning rate and batching settings for the single training epoch."""

    # Each phase is (cumulative fraction of documents, final learning rate). The rate changes
    # linearly within a phase. Decaying to 0 reduces the noise of the last steps.
    phases: tuple[tuple[float, float], ...] = (
        (1 / 32, 0.05),
        (1 / 8, 0.05),
        (1 / 2, 0.04),
        (1, 0.0),
    )
    tokens_per_shard: int = 1_500_000
    # Batch size for a full shard. Smaller shards run as many steps with smaller batches.
    windows_per_step: int = 448
    seed: int = 0

    def __post_init__(self) -> None:
        boundaries = [0, *(end for end, _ in self.phases)]
        if boundaries != sorted(boundaries) or boundaries[-1] != 1:
            raise ValueError(
                "The phases must follow each other and end with all documents."
            )


@dataclass(frozen=True)
class _Alphabet:
    """The network's vocabulary: one symbol per frequent subword and one shared by all others."""

    network: Network
    frequencies: np.ndarray
    # Indexed by subword id: its symbol and the natural log of its probability given that symbol.
    symbols: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, shape: Architecture) -> _Alphabet:
        num_frequent = min(shape.symbols - 1, np.count_nonzero(counts), len(counts) - 1)
        symbols = np.full(len(counts), num_frequent, np.min_scalar_type(num_frequent))
        symbols[np.argsort(-counts, kind="stable")[:num_frequent]] = np.arange(
            num_frequent
        )
        # Additive smoothing: the pseudocounts sum to the number of distinct observed subwords.
        smoothed = counts + max(np.count_nonzero(counts), 1) / len(counts)
        totals = np.bincount(symbols, smoothed)
        # Balance classes by square-root frequency to keep the second softmax small on average.
        sqrt_cumsum = np.cumsum(np.sqrt(totals))
        class_starts = np.searchsorted(
            sqrt_cumsum, sqrt_cumsum[-1] * np.arange(shape.classes) / shape.classes
        )
        network = Network(
            shape, (*np.unique(class_starts).tolist(), len(totals)), int(symbols[-1])
        )
        return cls(
            network, totals / totals.sum(), symbols, np.log(smoothed / totals[symbols])
        )

    def read(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return unpack(ids, np.min_scalar_type(len(self.symbols) - 1))


def _encode(
    subwords: SubwordTokenizer, frequent: pa.RecordBatch, texts: pa.Array
) -> Sequence:
    words, offsets = split_words(texts)
    word_indices = pc.index_in(words, frequent["word"]).fill_null(-1).to_numpy().copy()
    is_rare = word_indices < 0
    rare_words = words.filter(is_rare)
    rare_encoded = rare_words.dictionary_encode()
    rare_vocab = rare_encoded.dictionary
    word_indices[is_rare] = len(frequent) + rare_encoded.indices.to_numpy()

    log_counts = np.append(
        np.log10(frequent["count"].to_numpy() + SMOOTHING), np.zeros(len(rare_vocab))
    )
    subword_ids = pa.concat_arrays([frequent["ids"], subwords.spell(rare_vocab)]).take(
        word_indices
    )
    return (
        np.diff(offsets),
        np.add.reduceat(log_counts.take(word_indices), offsets[:-1]),
        pa.ListArray.from_arrays(prefix_sums(is_rare)[offsets], rare_words),
        pack(subword_ids.values.to_numpy(), subword_ids.offsets.to_numpy()[offsets]),
    )


def _collect_frequent_words(
    vocabulary: DataFrame, limit: int, subwords: SubwordTokenizer
) -> pa.RecordBatch:
    top_words = keep_most_frequent(vocabulary, limit).select("word", "count").toArrow()
    # Keep the most frequently accessed entries adjacent for CPU cache locality.
    top_words = top_words.sort_by([("count", "descending")])
    words, counts = (column.combine_chunks() for column in top_words.columns)
    words = words.cast(pa.string())
    return pa.record_batch(
        {"word": words, "count": counts, "ids": subwords.spell(words)}
    )


def _count_subwords(train_df: DataFrame, end_id: int) -> np.ndarray:
    def count_batch(ids: pa.Array) -> Sequence:
        counts = np.bincount(unpack(ids, np.min_scalar_type(end_id))[0])
        return np.flatnonzero(counts), counts[counts > 0]

    partial_counts = flat_map(
        train_df.select("ids"), count_batch, "id int, count bigint", BATCH_BYTES
    )
    totals = partial_counts.groupBy("id").sum("count").toArrow()
    counts = np.zeros(end_id + 1, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _sum_replica_weights(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_batches = (
        batch["units"].flatten().to_numpy().reshape(len(batch), -1) for batch in batches
    )
    total = sum(chunks.sum(axis=0) for chunks in chunk_batches)
    yield pa.record_batch({"first": [key[0].as_py()], "units": [total]})


def _train_phase(
    shards: DataFrame,
    alphabet: _Alphabet,
    weights: np.ndarray,
    learning_rates: tuple[float, float],
    schedule: TrainingSchedule,
) -> np.ndarray:
    """Train one replica per shard and return their average, weighted by token count."""
    start_lr, end_lr = learning_rates

    def train_shard(shard: pa.Table) -> pa.Table:
        ids, lengths = alphabet.read(shard.sort_by("turn")["ids"])
        network = alphabet.network
        symbols = alphabet.symbols[ids]
        percent_full = math.ceil(100 * len(ids) / schedule.tokens_per_shard)
        batch_size = max(
            schedule.windows_per_step * min(percent_full, 100) // 100, MIN_BATCH_SIZE
        )
        batches = network.windows(symbols, lengths, batch_size, schedule.seed)
        trained = network.train(
            weights, batches, lambda n: start_lr + (end_lr - start_lr) * n / len(ids)
        )
        # Append a 1, whose weighted sum across replicas is the denominator of the average.
        replica = np.append(trained.astype(np.float64), 1)
        quantized = percent_full * np.rint(replica / WEIGHT_UNIT).astype(np.int64)
        chunk_offsets = np.arange(0, len(quantized), WEIGHTS_PER_ROW)
        return pa.table(
            {"first": chunk_offsets, "units": np.split(quantized, chunk_offsets[1:])}
        )

    replicas = shards.groupBy("shard").applyInArrow(train_shard, WEIGHTS_SCHEMA)
    chunk_sums = replicas.groupBy("first").applyInArrow(
        _sum_replica_weights, WEIGHTS_SCHEMA
    )
    sums = pc.list_flatten(chunk_sums.toArrow().sort_by("first")["units"]).to_numpy()
    return (sums[:-1] / sums[-1]).astype(np.float32) if len(sums) else weights


def _assign_training_order(
    train_df: DataFrame, schedule: TrainingSchedule
) -> DataFrame:
    """Return each row's ``ids`` and a sort key ``turn`` in [0, 1), salting hot keys."""
    sort_key = F.xxhash64(F.lit(schedule.seed), *KEY).alias("turn")
    is_hot_key = (F.count("*") > 1) & (
        F.sum("n_tokens") > HOT_KEY_FRACTION * schedule.tokens_per_shard
    )
    hot_keys = (
        train_df.groupBy(sort_key).agg(is_hot_key.alias("is_crowd")).filter("is_crowd")
    )
    salted = salt_hot_keys(
        train_df.select("ids", sort_key), LookupTable.of(hot_keys.select("turn"))
    )
    return salted.withColumn("turn", F.shiftrightunsigned("turn", 11) / 2**53)


def _train(
    train_df: DataFrame,
    num_tokens: int,
    alphabet: _Alphabet,
    schedule: TrainingSchedule,
) -> np.ndarray:
    weights = alphabet.network.initial_weights(alphabet.frequencies, schedule.seed)
    keyed_df = _assign_training_order(train_df, schedule)
    schedule_start = (0, schedule.phases[0][1])
    for (start, start_lr), (end, end_lr) in pairwise(
        [schedule_start, *schedule.phases]
    ):
        num_shards = max(
            math.ceil(num_tokens * (end - start) / schedule.tokens_per_shard), 1
        )
        # Training is compute-heavy relative to its input size, so give each shard its own task.
        shards = (
            keyed_df.filter((F.col("turn") >= start) & (F.col("turn") < end))
            .withColumn("shard", F.pmod(F.hash("turn"), num_shards))
            .repartitionById(num_shards, "shard")
        )
        weights = _train_phase(shards, alphabet, weights, (start_lr, end_lr), schedule)
    return weights


def _score(alphabet: _Alphabet, scorer: Scorer, ids: pa.Array) -> Sequence:
    ids, lengths = alphabet.read(ids)
    network = alphabet.network
    log_probs = alphabet.log_shares[ids]
    for windows in network.windows(alphabet.symbols[ids], lengths, SCORING_BATCH_SIZE):
        positions, symbol_log_probs = scorer.log_probabilities(windows)
        log_probs[positions] += symbol_log_probs
    return (np.add.reduceat(log_probs, prefix_sums(lengths)[:-1]) / math.log(10),)


def _rare_word_totals(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count unknown words and sum the smoothed log counts of rare words over all rows per key."""
    count = F.coalesce("count", F.lit(0))
    rare_words = encoded.select(*KEY, F.explode("rare_words").alias("rare"))
    # Spark sorts by every equi-join key, and sorting by one hash is much faster than by strings,
    # so compare the words with a range predicate.
    same_word = F.col("rare").between(F.col("word"), F.col("word"))
    return (
        rare_words.join(
            vocabulary, (F.xxhash64("rare") == F.xxhash64("word")) & same_word, "left"
        )
        .groupBy(*KEY)
        .agg(
            F.count_if(count == 0).alias("n_unknown"),
            F.sum(F.log10(count + SMOOTHING)).alias("rare_logs"),
        )
    )


def score_documents(
    docs: DataFrame,
    train: Column | None = None,
    tokenizer_file: str | None = None,
    shape: Architecture = Architecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Train on the rows where ``train`` is true (default: all), and score every row.

    A text's tokens are its words, with ASCII letters lowercased, plus an end-of-text token. Adds:

    * ``n_tokens``, the token count, and ``n_known``, the count of those seen in training;
    * ``train_tokens``, the number ``N`` of training tokens;
    * ``base_score``, the sum of ``log10((c + 0.5) / (N + 0.5 (V + 1)))``, where ``c`` is a token's
      training count and ``V`` is the vocabulary size;
    * ``score``, the network's log10 probability of the tokens' subwords.

    Null and blank texts contain only the end-of-text token. Long texts are scored in full using
    overlapping windows. Duplicate rows each count in training and get identical results. Without
    training rows, both models are uniform. Other columns are preserved unless an output column has
    the same name. Empty input gives empty output. See :meth:`SubwordTokenizer.load` for
    ``tokenizer_file``.
    """
    subwords = SubwordTokenizer.load(tokenizer_file)
    is_train = F.lit(True) if train is None else train
    texts = docs.select(sanitized_text(), *key_columns().values(), is_train).toDF(
        "text", *KEY, "learns"
    )

    with releasing_shuffles(docs.sparkSession):
        vocabulary = materialize(count_words(texts.filter("learns").select("text")))
        vocab_size, train_tokens = vocabulary.selectExpr(
            "count(*)", "coalesce(sum(count), 0)"
        ).first()
        encode = partial(
            _encode,
            subwords,
            _collect_frequent_words(vocabulary, frequent_words, subwords),
        )
        encoded = expand_struct(
            texts, make_struct_udf(encode, ENCODED_SCHEMA, BATCH_BYTES)("text")
        )
        encoded = materialize(encoded.drop("text"))

        counts = _count_subwords(encoded.filter("learns"), subwords.end_id)
        alphabet = _Alphabet.of(counts, shape)
        weights = _train(
            encoded.filter("learns"), int(counts.sum()), alphabet, schedule
        )

    scorer = Scorer(alphabet.network, weights)
    score = make_struct_udf(partial(_score, alphabet, scorer), "score double")("ids")[
        "score"
    ]
    per_text_aggs = (
        F.max(name).alias(name) for name in ("n_tokens", "frequent_logs", "score")
    )
    n_tokens = F.col("n_tokens")
    n_rows = F.col("n_rows")
    log_count_sum = F.col("frequent_logs") + F.col("rare_logs") / n_rows
    results = (
        encoded.withColumn("score", score)
        .groupBy(*KEY)
        .agg(F.count("*").alias("n_rows"), *per_text_aggs)
        .join(_rare_word_totals(encoded, vocabulary), list(KEY), "left")
        .fillna(0, ["n_unknown", "rare_logs"])
        .select(
            *KEY,
            "n_tokens",
            (n_tokens - F.expr("n_unknown div n_rows")).alias("n_known"),
            F.lit(train_tokens).cast("bigint").alias("train_tokens"),
            (
                log_count_sum
                - n_tokens * math.log10(train_tokens + SMOOTHING * (vocab_size + 1))
            ).alias("base_score"),
            "score",
        )
    )
    return attach_results(docs, results)
