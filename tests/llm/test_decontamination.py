"""Tests for spaced-seed decontamination against a brute-force comparison of all alignments."""

import random
from itertools import combinations

import pytest

from tests import rows
from tests.llm.texts import collect_sorted_by_id, corpus, generate_unique_words
from thermoload.llm.decontamination import (
    SpacedSeedConfig,
    decontaminate,
    find_contamination,
)


def benchmark(spark, items):
    records = [(item_id, " ".join(words)) for item_id, words in enumerate(items)]
    return rows.table(spark, "item_id bigint, text string", records)


def overlaps_by_brute_force(words, item):
    window_size, max_mismatches = (
        (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 7))
    )
    return any(
        sum(
            a != b
            for a, b in zip(
                words[doc_start : doc_start + window_size], item[item_start:]
            )
        )
        <= max_mismatches
        for doc_start in range(len(words) - window_size + 1)
        for item_start in range(len(item) - window_size + 1)
    )


def test_matches_windows_with_two_substitutions_but_not_three(spark):
    item = generate_unique_words(30, "item")
    patterns = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        generate_unique_words(n % 5, n)
        + ["other" if i in substitutions else item[9 + i] for i in range(13)]
        for n, substitutions in enumerate(patterns)
    ]
    clean_df = decontaminate(corpus(spark, texts), benchmark(spark, [item]))
    assert sorted(rows.values(clean_df, "doc_id")) == list(range(78, len(patterns)))


def test_near_misses_match_brute_force_across_multiple_blocks(spark):
    rng = random.Random(2)
    texts = [rng.choices("ab", k=rng.randrange(30)) for _ in range(120)]
    items = [rng.choices("ab", k=length) for length in range(5, 22)]
    result = find_contamination(
        corpus(spark, texts), benchmark(spark, items), block_bytes=200
    )
    actual = [
        {overlap.item_id for overlap in overlaps}
        for overlaps in collect_sorted_by_id(result, "overlaps")
    ]
    assert actual == [
        {
            item_id
            for item_id, item in enumerate(items)
            if overlaps_by_brute_force(words, item)
        }
        for words in texts
    ]


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item = generate_unique_words(20, "item")
    passage = ",\n".join([*item[:9], "changed", *item[10:]]).upper()
    docs = corpus(spark, [f"Über: {passage}! Ende", item[:10], item[10:]])
    result = find_contamination(docs, benchmark(spark, [item]))
    assert collect_sorted_by_id(result, "contaminated", "overlaps") == [
        (True, [(6, 6 + len(passage), 0, 19)]),
        (False, []),
        (False, []),
    ]


def test_mismatch_tolerance_for_short_items_depends_on_length(spark):
    items = [generate_unique_words(length, length) for length in range(1, 13)]
    cases = [
        (item, substitutions)
        for item in items
        for count in range(3)
        for substitutions in combinations(range(len(item)), count)
    ]
    texts = [
        ["other" if i in substitutions else w for i, w in enumerate(item)]
        for item, substitutions in cases
    ]
    result = find_contamination(corpus(spark, texts), benchmark(spark, items))
    assert collect_sorted_by_id(result, "contaminated") == [
        len(substitutions) <= len(item) // 7 for item, substitutions in cases
    ]


def test_logs_items_skipped_as_too_short(spark, caplog):
    items = [[], generate_unique_words(2, "two"), generate_unique_words(3, "three")]
    clean_df = decontaminate(
        corpus(spark, items), benchmark(spark, items), SpacedSeedConfig(shortest_item=3)
    )
    assert sorted(rows.values(clean_df, "doc_id")) == [0, 1]
    assert "2 of a block's 3 items are too short" in caplog.text


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss substitutions"):
        SpacedSeedConfig(masks=("1111111",))
