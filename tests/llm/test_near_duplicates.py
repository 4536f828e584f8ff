"""Tests for near-duplicate detection against an all-pairs reference, and for sketch properties."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests import rows
from tests.llm.texts import SCHEMA, collect_sorted_by_id, corpus, generate_unique_words
from thermoload.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from thermoload.llm.sketches import EMPTY_BIN, fast_sketches
from thermoload.llm.tokens import mix64
from thermoload.operators.joins import BROADCAST_LIMIT_SETTING

BIGRAM_CONFIG = SimilarityConfig(shingle_words=2)


def components_by_brute_force(texts):
    shingle_sets = [set(zip(words, words[1:])) or set(words) for words in texts]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (len(shingles), label, label == n)
        for n, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    elements = mix64(np.arange(200 * size)).reshape(200, size)
    full_sketches = fast_sketches(elements.ravel(), np.full(200, size), 128)
    subset_sketches = fast_sketches(
        elements[:, size // 5 :].ravel(), np.full(200, size * 4 // 5), 128
    )
    similarity = (full_sketches == subset_sketches).mean(axis=1)
    assert (full_sketches != EMPTY_BIN).all() and (subset_sketches != EMPTY_BIN).all()
    assert similarity.mean() == pytest.approx(0.8, abs=0.01)
    assert similarity.std() < 1.15 * (0.8 * 0.2 / 128) ** 0.5
    complement_sketches = fast_sketches(
        elements[:, : size // 5].ravel(), np.full(200, size // 5), 128
    )
    assert (np.minimum(subset_sketches, complement_sketches) == full_sketches).all()


def test_large_clusters_near_threshold_match_brute_force_with_small_tiles(
    spark, setting
):
    setting(BROADCAST_LIMIT_SETTING, 50_000)
    rng = random.Random(3)
    base = generate_unique_words(41, "base")
    chain = generate_unique_words(90, "chain")
    texts = [
        [rng.choice("xy") if rng.random() < 0.08 else word for word in base]
        for _ in range(250)
    ]
    texts += [chain[start : start + 20] for start in range(0, 70, 2)]
    texts += [generate_unique_words(30, "copy")] * 150 + [
        [],
        [],
        ["one"],
        ["one"],
        ["one", "one"],
    ]
    for seed in range(40):
        texts += [
            generate_unique_words(11, seed),
            generate_unique_words(11, seed)[: 9 - seed % 2],
        ]
    rng.shuffle(texts)

    expected = components_by_brute_force(texts)
    result = find_near_duplicates(corpus(spark, texts), BIGRAM_CONFIG, tile_weight=3000)
    assert (
        collect_sorted_by_id(result, "n_shingles", "component_id", "kept") == expected
    )
    assert 100 < sum(is_kept for _, _, is_kept in expected) < 250


def test_keeps_one_row_per_group_and_ignores_only_ascii_case(spark):
    text = " ".join(generate_unique_words(99, "text"))
    records = [
        (None, text, "aa", "web"),
        (7, text.upper() + "\nmore", "aa", "web"),
        *[(3, text + " end", "aa", "web")] * 2,
        (8, "É", None, None),
        (9, "é", None, None),
        (10, None, None, None),
        (11, " ", None, None),
    ]
    deduplicated_df = drop_near_duplicates(rows.table(spark, SCHEMA, records))
    assert sorted(rows.collect_tuples(deduplicated_df)) == records[3:]
