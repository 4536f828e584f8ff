"""Tests for the attention network's math and for document scoring in Spark."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import collect_sorted_by_id, corpus
from thermoload.llm import attention, scoring
from thermoload.llm.attention import Architecture, Network
from thermoload.llm.queries import language_model_scores
from thermoload.llm.scoring import TrainingSchedule, score_documents
from thermoload.llm.subwords import SubwordTokenizer, dictionary_encode_words

NETWORK = Network(
    Architecture(context=6, stride=4, width=6), (0, 1, 3, 7), start_symbol=6
)


@pytest.fixture
def weights():
    size = len(NETWORK.initial_weights(np.full(7, 1 / 7), seed=0))
    return np.random.default_rng(0).normal(0, 0.7, size)


def log_probabilities(weights, *texts, seed=None):
    symbols = np.concatenate(texts)
    lengths = np.array([len(text) for text in texts])
    log_probs = [[] for _ in symbols]
    for windows in NETWORK.windows(symbols, lengths, 3, seed):
        for position, value in zip(*NETWORK.log_probabilities(weights, windows)):
            log_probs[position].append(value)
    assert all(len(values) == 1 for values in log_probs)
    return np.concatenate(log_probs)


def test_gradient_matches_finite_differences(weights):
    symbols = np.random.default_rng(1).integers(0, 7, 20)
    (windows,) = NETWORK.windows(symbols, np.array([3, 17]), 99, seed=0)

    def loss(params):
        return -NETWORK.log_probabilities(params, windows)[1].sum() / np.log(2)

    steps = 1e-6 * np.eye(len(weights))
    numeric_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps
    ]
    assert NETWORK.gradient(weights, windows) == pytest.approx(
        numeric_gradient, abs=1e-5
    )


def test_each_token_is_scored_once_using_only_its_document_prefix(weights):
    texts = [
        np.random.default_rng(length).integers(0, 7, length) for length in range(1, 20)
    ]
    batched = log_probabilities(weights, *texts)
    assert batched == pytest.approx(
        np.concatenate([log_probabilities(weights, t) for t in texts])
    )
    assert len(log_probabilities(weights, *texts, seed=1)) == len(batched)
    expected = log_probabilities(weights, texts[-1])
    for length in range(1, 19):
        assert log_probabilities(weights, texts[-1][:length]) == pytest.approx(
            expected[:length]
        )


def test_next_symbol_probabilities_sum_to_one_and_depend_on_earlier_windows(weights):
    def predict_next(prefix):
        return np.exp(
            [log_probabilities(weights, np.array([*prefix, s]))[-1] for s in range(7)]
        )

    first = predict_next([1, 2, 3, 4, 5, 0])
    second = predict_next([1, 2, 3, 0, 5, 0])
    assert (first.sum(), second.sum()) == pytest.approx((1, 1))
    assert first != pytest.approx(second)


def test_subword_tokenization_round_trips():
    tokenizer = SubwordTokenizer.load()
    dictionary, indices, offsets = dictionary_encode_words(
        pa.array([" Ünd\tTHE x " + "é1" * 99, "", "\n"])
    )
    assert dictionary.take(indices).to_pylist() == [
        "Ünd",
        "the x",
        "é1" * 99,
        "",
        "",
        "",
    ]
    assert list(offsets) == [0, 4, 5, 6]
    *token_ids, end_ids = tokenizer.spell(dictionary).to_pylist()
    assert [
        tokenizer.encoding.decode(ids)[1:] for ids in token_ids
    ] == dictionary.to_pylist()[:-1]
    assert end_ids == [tokenizer.end_id]


def test_network_learns_non_adjacent_dependencies_regardless_of_partitioning(spark):
    def make_text(seed, correlated=True):
        pairs = np.random.default_rng(seed).integers(0, 4, (40, 2))
        adjectives = ["red", "blue", "cold", "old"]
        nouns = ["fire", "sea", "ice", "man"]
        return " ".join(
            f"{adjectives[a]} and {nouns[a if correlated else b]}" for a, b in pairs
        )

    docs_df = corpus(
        spark,
        [make_text(0), make_text(0, correlated=False), *map(make_text, range(2, 400))],
    )
    options = {
        "train": F.col("doc_id") >= 2,
        "schedule": TrainingSchedule(tokens_per_shard=12_000, windows_per_step=16),
    }
    metric_columns = "score", "base_score", "n_known", "train_tokens"
    metrics = collect_sorted_by_id(score_documents(docs_df, **options), *metric_columns)
    (correlated_score, base_score, n_known, train_tokens), (random_score, *_) = metrics[
        :2
    ]
    assert (n_known, train_tokens) == (121, 398 * 121)
    assert base_score < 2 * correlated_score and random_score < 2 * correlated_score < 0

    repartitioned_metrics = collect_sorted_by_id(
        score_documents(docs_df.repartition(3), frequent_words=1, **options),
        *metric_columns,
    )
    assert np.array(repartitioned_metrics) == pytest.approx(np.array(metrics), rel=1e-6)


def test_network_trained_on_large_corpus_beats_unigram_baseline_on_held_out_text(
    spark, samples
):
    held_out_df = language_model_scores(spark, str(samples / "sf0.1")).filter(
        "held_out"
    )
    network_score, unigram_score = held_out_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert unigram_score < network_score < 0


def test_scores_are_clipped_only_when_out_of_range(weights, monkeypatch):
    clipped_maxima, original_clip = [], np.clip

    def clip_spy(scores, *limits, out):
        clipped_maxima.append(np.abs(scores).max())
        return original_clip(scores, *limits, out=out)

    monkeypatch.setattr(np, "clip", clip_spy)
    text = np.random.default_rng(2).integers(0, 7, 40)
    log_probabilities(weights, text)
    assert not clipped_maxima
    large_weights = weights.astype(np.float32)
    weight_views = NETWORK._parts(large_weights)
    for matrix in weight_views.query, weight_views.to_class, weight_views.to_symbol:
        matrix *= 300
    assert np.isfinite(log_probabilities(large_weights, text)).all()
    assert min(clipped_maxima) > attention.MAX_SCORE


def test_scorer_precomputes_symbol_pair_table_unless_it_exceeds_size_limit(
    weights, monkeypatch
):
    symbols = np.random.default_rng(3).integers(0, 7, 200)
    batches = list(NETWORK.windows(symbols, np.array([1, 199]), 9))
    sizes, original_odds = [], attention._odds

    def odds_spy(queries, keys):
        sizes.append(original_odds(queries, keys).size)
        return original_odds(queries, keys)

    def score_batches():
        scorer = attention.Scorer(NETWORK, weights)
        return np.concatenate(
            [scorer.log_probabilities(windows)[1] for windows in batches]
        )

    monkeypatch.setattr(attention, "_odds", odds_spy)
    lookup_scores = score_batches()
    assert sizes == [7 * 7]
    monkeypatch.setattr(attention, "MAX_TABLE_CELLS", 7 * 7 - 1)
    assert score_batches() == pytest.approx(lookup_scores, rel=1e-12)
    assert len(sizes) == 1 + len(batches)


def test_rare_word_join_sorts_by_hash_and_handles_collisions(
    spark, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(F, "xxhash64", F.length)
    encoded_df = spark.sql(
        "SELECT 1 id, 2 text_hash, array('ab', 'cd', 'ab', 'ef') rare_words"
    )
    vocabulary_df = spark.sql(
        "VALUES ('ab', 3L), ('cd', 7L), ('gh', 9L) counts(word, count)"
    )
    totals_df = scoring._rare_word_totals(encoded_df, vocabulary_df)
    plan = totals_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[length\([^,]+\], \[length\([^,]+\]", plan)
    assert totals_df.collect() == [
        (1, 2, 1, pytest.approx(np.log10(3.5 * 7.5 * 3.5 * 0.5)))
    ]
