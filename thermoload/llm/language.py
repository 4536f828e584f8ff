"""Word-based language identification with backoff to character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language
identification" (VarDial 2016). For a word in any language's vocabulary, the cost per language is
its negative log relative frequency, or a fixed penalty if that language lacks it. An
out-of-vocabulary word uses the mean cost of its known n-grams, at the longest length with a match.
The language with the lowest total cost is predicted.

Even gibberish gets a prediction, because its words back off to unigrams with high gains (cost
reductions relative to the penalty). The *fit* score detects this: it is the predicted language's
mean gain over all trigrams in the text, including unknown ones, divided by the expected gain for
held-out text in that language.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.llm.batches import flat_map, make_struct_udf
from thermoload.llm.corpus import sanitized_text, expand_struct
from thermoload.llm.frequencies import keep_most_frequent
from thermoload.llm.tokens import (
    GOLDEN_RATIO_64,
    HashIndex,
    Tokens,
    tokenize_alphabetic,
    mix64,
    spread,
)
from thermoload.runtime.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
WHOLE_WORD = 0
FIT_NGRAM_LENGTH = 3
# Cost of a feature missing from a language, equivalent to a relative frequency of 10 ** -PENALTY.
PENALTY = 7.0
MAX_LANGUAGES = 2_000
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Model returned by :func:`train_language_model`. Its size is bounded regardless of corpus size."""

    # Ordered by document count, descending.
    languages: tuple[str, ...]
    # Maps a word or n-gram to its entries, each a language and a gain (the penalty minus the cost).
    features: HashIndex
    entry_languages: np.ndarray
    entry_gains: np.ndarray
    # Mean leave-one-out trigram gain per language.
    usual_gains: np.ndarray


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each value and the index of one occurrence of each unique value."""
    codes, uniques = pd.factorize(values)
    unique_indices = np.empty(len(uniques), np.int64)
    unique_indices[codes] = np.arange(len(values))
    return codes, unique_indices


def _extract_features(
    words: Tokens, word_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word or n-gram hashes and, for each, its source word's position in ``word_indices``."""
    if length == WHOLE_WORD:
        return words.hashes[word_indices], np.arange(len(word_indices))
    # Include word boundaries in all n-grams except unigrams.
    padding = int(length > 1)
    starts = words.starts[word_indices] - padding
    ends = words.ends[word_indices] + padding
    word_ids, offsets = spread(np.maximum(ends - starts - length + 1, 0))
    positions = starts[word_ids] + offsets
    hashes = np.full(len(positions), length, np.uint64)
    for step in range(length):
        hashes = hashes * GOLDEN_RATIO_64 + words.symbols[step:].take(positions)
    return mix64(hashes), word_ids


def _count_features(texts: pa.Array, labels: pa.Array) -> Sequence:
    words = tokenize_alphabetic(texts)
    languages = np.repeat(labels.to_numpy(), words.counts).astype(np.uint64)
    codes, word_indices = _factorize(words.hashes + languages)
    occurrences = np.bincount(codes)
    languages = languages[word_indices]
    parts = []
    for length in range(MAX_NGRAM_LENGTH + 1):
        hashes, word_ids = _extract_features(words, word_indices, length)
        codes, unique_indices = _factorize(hashes + languages[word_ids])
        counts = np.bincount(codes, occurrences[word_ids])
        parts.append(
            (
                languages[word_ids[unique_indices]],
                np.full(len(unique_indices), length),
                hashes[unique_indices],
                counts,
            )
        )
    return [np.concatenate(column).astype(np.int64) for column in zip(*parts)]


def train_language_model(
    labelled: DataFrame,
    documents_per_language: int = 5_000,
    max_entries: int = 1_200_000,
) -> LanguageModel:
    """Learn word and n-gram frequencies from the ``text`` and ``lang`` columns.

    Languages with more than ``documents_per_language`` documents are downsampled by hash to that
    expected size. The model keeps at most ``max_entries`` of the highest frequencies, with an equal
    quota per language and feature length. Rows whose ``lang`` is null or ``und`` are ignored; if no
    rows remain, the model has no languages.
    """
    labelled = labelled.where(F.col("lang") != UNDETERMINED)
    ranked_languages = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    doc_counts = dict(ranked_languages.limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels.")

    label = (
        F.array_position(F.lit(list(doc_counts)).cast("array<string>"), F.col("lang"))
        - 1
    )
    doc_count = F.get(
        F.lit(list(doc_counts.values())).cast("array<bigint>"), label.cast("int")
    )
    is_sampled = (
        F.pmod(F.xxhash64("doc_id", "text"), doc_count) < documents_per_language
    )
    sample = labelled.where(is_sampled).select(
        sanitized_text().alias("text"), label.alias("label")
    )
    schema = "language bigint, length bigint, feature bigint, count bigint"
    counts = materialize(
        flat_map(sample, _count_features, schema, SLICE_BYTES)
        .groupBy("language", "length", "feature")
        .agg(F.sum("count").alias("count"))
    )

    group_limit = max_entries // (max(len(doc_counts), 1) * (MAX_NGRAM_LENGTH + 1))
    count, total = F.col("count"), F.col("total")
    gain, held_out_gain = (
        F.greatest(PENALTY + F.log10(occurrences / total), F.lit(0.0))
        for occurrences in (count, count - 1)
    )
    weighted_gain = F.when(
        F.col("length") == FIT_NGRAM_LENGTH, held_out_gain * count / total
    ).otherwise(0.0)
    top_features = keep_most_frequent(
        counts, group_limit, within=["language", "length"]
    )
    entries = top_features.select(
        "feature",
        F.col("language").cast("smallint"),
        gain.cast("float"),
        weighted_gain.cast("float"),
    )
    features, languages, gains, weighted_gains = (
        column.to_numpy() for column in entries.toArrow().columns
    )
    index = HashIndex.of(
        features.view(np.uint64), np.arange(len(features), dtype=np.int32)
    )
    expected_gains = np.bincount(languages, weighted_gains, len(doc_counts))
    return LanguageModel(tuple(doc_counts), index, languages, gains, expected_gains)


def _word_gains(
    model: LanguageModel, words: Tokens, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of position in ``word_indices``, language and gain contribution."""
    unscored = np.arange(len(word_indices))
    parts = []
    for length in (WHOLE_WORD, *range(MAX_NGRAM_LENGTH, 0, -1)):
        hashes, word_ids = _extract_features(words, word_indices[unscored], length)
        hits, entries = model.features.join(hashes)
        match_counts = np.bincount(
            word_ids[hits[np.diff(hits, prepend=-1) > 0]], minlength=len(unscored)
        )
        gains = model.entry_gains[entries] / match_counts[word_ids[hits]]
        parts.append((unscored[word_ids[hits]], model.entry_languages[entries], gains))
        unscored = unscored[match_counts == 0]
    return tuple(np.concatenate(column) for column in zip(*parts))


def _compute_fit_scores(
    model: LanguageModel, words: Tokens, word_codes: np.ndarray, predictions: np.ndarray
) -> np.ndarray:
    """Score each text's fit to its predicted language, defaulting to 1 if training data is too sparse."""
    text_ids = np.repeat(np.arange(len(predictions)), words.counts)
    pair_codes, word_indices = _factorize(
        word_codes * len(model.languages) + predictions[text_ids]
    )
    hashes, word_ids = _extract_features(words, word_indices, FIT_NGRAM_LENGTH)
    hits, entries = model.features.join(hashes)
    language_mask = (
        model.entry_languages[entries]
        == predictions[text_ids[word_indices]][word_ids[hits]]
    )
    gains = np.bincount(
        word_ids[hits[language_mask]],
        model.entry_gains[entries[language_mask]],
        len(word_indices),
    )
    trigram_counts = np.bincount(word_ids, minlength=len(word_indices))
    observed_gains = np.bincount(text_ids, gains[pair_codes], len(predictions))
    expected_gains = (
        np.bincount(text_ids, trigram_counts[pair_codes], len(predictions))
        * model.usual_gains[predictions]
    )
    return np.divide(
        observed_gains,
        expected_gains,
        out=np.ones(len(predictions)),
        where=expected_gains > 0,
    )


def _predict(model: LanguageModel, texts: pa.Array, with_fit: bool = False) -> Sequence:
    if not model.languages:
        return [UNDETERMINED] * len(texts), *np.zeros((1 + with_fit, len(texts)))
    words = tokenize_alphabetic(texts)
    text_ids = np.repeat(np.arange(len(texts)), words.counts)
    word_codes, word_indices = _factorize(words.hashes)
    word_ids, languages, gains = _word_gains(model, words, word_indices)

    total_gains = np.empty((len(model.languages), len(texts)))
    for language in range(len(model.languages)):
        language_mask = languages == language
        word_gains = np.bincount(
            word_ids[language_mask], gains[language_mask], len(word_indices)
        )
        total_gains[language] = np.bincount(
            text_ids, word_gains[word_codes], len(texts)
        )

    is_recognized = np.bincount(word_ids, minlength=len(word_indices)) > 0
    coverage = np.bincount(
        text_ids, is_recognized[word_codes], len(texts)
    ) / np.maximum(words.counts, 1)
    posterior = 1 / np.power(10.0, total_gains - total_gains.max(axis=0)).sum(axis=0)
    predictions = np.where(
        words.counts > 0, total_gains.argmax(axis=0), len(model.languages)
    )
    fit_scores = (
        [_compute_fit_scores(model, words, word_codes, total_gains.argmax(axis=0))]
        if with_fit
        else []
    )
    return (
        pa.array([*model.languages, UNDETERMINED]).take(predictions),
        posterior * coverage,
        *fit_scores,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, using only the text and without a shuffle.

    The score is the predicted language's posterior probability times the fraction of words with at
    least one known feature. Ties go to the language with more training documents, so text in an
    unknown script gets the most common language and a score of 0. The result is ``und`` and 0 if the
    text is null or has no letters, or if the model has no languages. Duplicate rows get the same
    result, other columns pass through unless they share an output column's name, and empty input
    gives empty output.
    """
    predict_udf = make_struct_udf(
        partial(_predict, model), "lang_pred string, score double", SLICE_BYTES
    )
    return expand_struct(docs, predict_udf(sanitized_text()))


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    min_fit: float = 0.5,
) -> DataFrame:
    """Filter to rows identified as one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged, and ``languages`` defaults to all languages in the model. Texts
    identified as ``und`` are always dropped, as are those whose trigram gain is below ``min_fit``
    times the language's expected gain, such as gibberish.
    """
    allowed_languages = list(
        model.languages if languages is None else set(languages) - {UNDETERMINED}
    )
    schema = "lang_pred string, score double, fit double"
    predict_udf = make_struct_udf(
        partial(_predict, model, with_fit=True), schema, SLICE_BYTES
    )
    predictions = expand_struct(
        docs.select(F.struct("*").alias("row"), "text"), predict_udf(sanitized_text())
    )
    is_accepted = F.col("lang_pred").isin(allowed_languages) & (
        F.col("score") >= min_score
    )
    return predictions.where(is_accepted & (F.col("fit") >= min_fit)).select("row.*")
