"""Tests for substring deduplication against a brute-force sliding-window count."""

import random
from collections import Counter

import pytest

from tests.llm.texts import (
    collect_sorted_by_id,
    corpus,
    generate_unique_words,
    split_words,
)
from thermoload.llm.substrings import AnchorConfig, remove_repeated_passages


def deduplicate_by_brute_force(texts, window_size):
    def get_ngrams(words):
        return [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    counts = Counter(ngram for words in texts for ngram in get_ngrams(words))
    for words in texts:
        duplicate_starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed_indices = {
            i + offset for i in duplicate_starts for offset in range(window_size)
        }
        yield [word for i, word in enumerate(words) if i not in removed_indices]


def assert_matches_brute_force(spark, texts, config):
    result_df = remove_repeated_passages(corpus(spark, texts), config)
    actual = collect_sorted_by_id(result_df, "n_words", "n_removed", "kept_text")
    expected = zip(texts, deduplicate_by_brute_force(texts, config.window))
    assert [
        (n_words, n_removed, split_words(text)) for n_words, n_removed, text in actual
    ] == [
        (len(words), len(words) - len(kept_words), kept_words)
        for words, kept_words in expected
    ]
    return [n_removed for _, n_removed, _ in actual]


def test_removes_window_length_duplicates_at_all_offsets_but_keeps_shorter_ones(spark):
    texts = [
        generate_unique_words(offset, (left, right, length, side))
        + generate_unique_words(length, (left, right, length))
        for length in (35, 34)
        for left in range(21)
        for right in range(left, 21)
        for side, offset in enumerate((left, right))
    ]
    assert (
        assert_matches_brute_force(spark, texts, AnchorConfig())
        == [35] * 462 + [0] * 462
    )


def test_dense_overlapping_and_intra_document_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    texts = [rng.choices("abA", k=rng.randrange(80)) for _ in range(150)]
    texts += [["x"] * 9, ["y"] * 10, *[generate_unique_words(12, "copied")] * 70]
    removed_counts = assert_matches_brute_force(
        spark, texts, AnchorConfig(window=9, period=7, cover=(0, 1, 3))
    )
    assert removed_counts[150:152] == [0, 10] and 0 < sum(removed_counts) < sum(
        map(len, texts)
    )


def test_removed_spans_index_original_text_regardless_of_whitespace(spark):
    texts = ["é\U0001f600 a  b\nc tail", "a b\tc d", "a\x0bb\x0cc"]
    config = AnchorConfig(window=3, period=3, cover=(0, 1))
    result_df = remove_repeated_passages(corpus(spark, texts), config)
    assert collect_sorted_by_id(result_df, "removed_spans", "kept_text") == [
        ([(3, 9)], "é\U0001f600  tail"),
        ([], texts[1]),
        ([(0, 5)], ""),
    ]


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        AnchorConfig(cover=(0, 1, 2, 3, 4))
