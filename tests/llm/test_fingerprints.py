"""Tests for piecewise fingerprints: local edits, bounded signatures and compatible block sizes."""

import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.llm.texts import (
    collect_sorted_by_id,
    corpus,
    generate_unique_words,
    get_physical_plan,
    generate_text,
)
from thermoload.llm.fingerprints import add_fingerprints, fingerprint_similarity


def compute_similarities(spark, pairs):
    df = rows.table(spark, "a string, b string", pairs)
    return rows.values(
        df.select(fingerprint_similarity(F.col("a"), F.col("b")).alias("near")), "near"
    )


def test_similarity_decreases_with_fraction_of_text_changed(spark):
    words = generate_unique_words(3000, "base")
    variants = [
        words,
        ["inserted", *words],
        words[:-1] + ["last"],
        words[:2000] + generate_unique_words(1000, "other"),
        generate_unique_words(3000, "other"),
    ]
    fingerprints = collect_sorted_by_id(
        add_fingerprints(corpus(spark, variants)), "fingerprint"
    )
    identical, shifted, end_changed, third_changed, unrelated = compute_similarities(
        spark, [(fingerprints[0], fp) for fp in fingerprints]
    )
    assert identical == 1 and 0.9 < shifted < 1 and 0.9 < end_changed < 1
    assert 0.45 < third_changed < 0.85 and unrelated < 0.15


def test_signature_length_is_bounded_and_block_size_grows_with_text(spark):
    texts = [generate_text(count, count) for count in (30, 300, 3000, 30_000)] + [
        generate_text(30, 0) * 5000
    ]
    result = add_fingerprints(corpus(spark, texts))
    parts = [value.split(":") for value in collect_sorted_by_id(result, "fingerprint")]
    assert all(
        16 <= len(fine) <= 64 and len(coarse) <= len(fine) for _, fine, coarse in parts
    )
    block_sizes = [int(size) for size, _, _ in parts[:4]]
    assert block_sizes == sorted(set(block_sizes)) and all(
        (size // 3).bit_count() == 1 for size in block_sizes
    )
    assert "Exchange" not in get_physical_plan(result)


def test_text_is_similar_to_its_first_half(spark):
    halves = [generate_unique_words(1500, seed) for seed in range(8)]
    texts = [
        text
        for half in halves
        for text in (half, half + generate_unique_words(1500, half[0]))
    ]
    fingerprints = collect_sorted_by_id(
        add_fingerprints(corpus(spark, texts)), "fingerprint"
    )
    assert (
        sorted(
            compute_similarities(
                spark, list(zip(fingerprints[::2], fingerprints[1::2]))
            )
        )[2]
        > 0.3
    )


def test_similarity_uses_normalized_edit_distance_at_common_block_sizes(spark):
    expected = {
        ("6:abcdefgh:wxyz", "6:abcdefgX:wxyz"): 11 / 12,
        ("12:abcdefgh:wxyz", "6:QRSTUVWXYZ:abcdefg"): 7 / 8,
        ("6:QRSTUVWXYZ:abcdefg", "12:abcdefgh:wxyz"): 7 / 8,
        ("24:abcdefgh:wxyz", "6:abcdefgh:wxyz"): 0,
        ("3:a:b", "3:a:c"): 1 / 7,
        ("3::", "3::"): 1,
        ("3::", "3:a:b"): 0,
        (None, "3::"): None,
    }
    assert compute_similarities(spark, list(expected)) == pytest.approx(
        list(expected.values())
    )
