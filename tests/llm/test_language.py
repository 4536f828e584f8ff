"""Tests for language identification: held-out accuracy and scores against a brute-force reference."""

import math
import re
from collections import Counter, defaultdict

import pytest

from tests import rows
from tests.llm.texts import (
    SCHEMA,
    SYLLABLES,
    collect_sorted_by_id,
    corpus,
    generate_unique_words,
    generate_text,
)
from thermoload.llm.language import (
    identify_languages,
    keep_languages,
    train_language_model,
)


def make_labelled_docs(spark, labelled_texts):
    records = [
        (doc_id, text, lang, "web")
        for doc_id, (lang, text) in enumerate(labelled_texts)
    ]
    return rows.table(spark, SCHEMA, records)


def features(word, ngram_size):
    padded = f" {word} " if ngram_size > 1 else word
    ngram_size = ngram_size or len(word)
    return [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]


def identify_by_brute_force(training_data, text):
    counts = defaultdict(lambda: defaultdict(Counter))
    for lang, example in training_data:
        for word in re.findall(r"[^\W\d_]+", example.lower()):
            for ngram_size in range(6):
                counts[ngram_size][lang].update(features(word, ngram_size))
    costs = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        for ngram_size in (0, 5, 4, 3, 2, 1):
            counts_by_lang = counts[ngram_size]
            known_features = [
                f
                for f in features(word, ngram_size)
                if any(f in c for c in counts_by_lang.values())
            ]
            for lang, freqs in counts_by_lang.items():
                feature_costs = [
                    -math.log10(freqs[f] / freqs.total()) if freqs[f] else 7
                    for f in known_features
                ]
                costs[lang] += sum(feature_costs) / max(len(feature_costs), 1)
            if known_features:
                break
    best_lang = min(costs, key=costs.get)
    return best_lang, pytest.approx(
        1 / sum(10 ** (costs[best_lang] - c) for c in costs.values()), rel=1e-5
    )


def test_prefers_known_words_and_backs_off_to_shorter_ngrams(spark):
    training_data = [
        ("aa", "the the the cat sat, Thème hat"),
        ("bb", "the Katze Katze hat satt 12 ca"),
    ]
    texts = [
        "the",
        "HAT",
        "the hat",
        "atz",
        "cats",
        "h",
        "tea",
        "at-the",
        "eh 99 ta",
        "thèmes",
    ]
    model = train_language_model(make_labelled_docs(spark, training_data))
    predictions = collect_sorted_by_id(
        identify_languages(corpus(spark, texts), model), "lang_pred", "score"
    )
    assert predictions == [
        identify_by_brute_force(training_data, text) for text in texts
    ]


def test_small_sampled_model_identifies_held_out_texts_and_rejects_unrecognized_ones(
    spark,
):
    training_data = [
        (lang, generate_text(40, n, lang))
        for n in range(99)
        for lang in [*SYLLABLES, "bb"]
    ]
    training_data += [(None, "жук"), ("und", "жук")]
    model = train_language_model(
        make_labelled_docs(spark, training_data),
        documents_per_language=30,
        max_entries=900,
    )
    assert model.languages == ("bb", "aa", "cc") and len(model.entry_gains) <= 900

    held_out = [
        (lang, generate_text(5, -n, lang)) for n in range(1, 41) for lang in SYLLABLES
    ]
    docs = make_labelled_docs(
        spark, [*held_out, ("aa", "12 ² _"), ("aa", None), ("aa", "жук")]
    )
    predictions = collect_sorted_by_id(
        identify_languages(docs, model), "lang_pred", "score"
    )
    assert [lang for lang, _ in predictions[:120]] == [lang for lang, _ in held_out]
    assert predictions[120:] == [("und", 0), ("und", 0), ("bb", 0)]
    assert keep_languages(docs, model).count() == 120
    filtered_df = keep_languages(docs, model, ["cc", "und"], min_score=0)
    assert (
        filtered_df.columns == docs.columns
        and collect_sorted_by_id(filtered_df, "lang") == ["cc"] * 40
    )


def test_rejects_gibberish_and_unseen_language_in_known_script(spark):
    # The gibberish and the languages are synthetic test data.
    training_data = [
        (lang, generate_text(40, n, lang)) for n in range(50) for lang in ("aa", "bb")
    ]
    model = train_language_model(make_labelled_docs(spark, training_data))
    valid_texts = [
        generate_text(count, "new", lang)
        for count in (3, 30, 300)
        for lang in ("aa", "bb")
    ]
    unknown_texts = [
        text
        for n in (30, 300)
        for text in (generate_unique_words(n, n), generate_text(n, n, "cc"))
    ]
    assert (
        collect_sorted_by_id(
            keep_languages(corpus(spark, valid_texts + unknown_texts), model), "text"
        )
        == valid_texts
    )
