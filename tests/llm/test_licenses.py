"""Tests for license scanning: recall at the threshold, template disambiguation and match spans."""

from itertools import product

import pytest

from tests.llm.texts import (
    collect_sorted_by_id,
    corpus,
    generate_unique_words,
    get_physical_plan,
)
from thermoload.llm.license_templates import COMMON_LICENSES
from thermoload.llm.licenses import required_band_count, scan_licenses


def names(notices_per_doc):
    return [[notice.license for notice in notices] for notices in notices_per_doc]


def test_distinguishes_similar_templates_embedded_in_text(spark):
    texts = [
        " ".join(
            [
                *generate_unique_words(7 * n, n),
                license_text.upper(),
                *generate_unique_words(300, -n),
            ]
        )
        for n, (_, license_text) in enumerate(COMMON_LICENSES)
    ]
    result = scan_licenses(corpus(spark, texts))
    assert names(collect_sorted_by_id(result, "licenses")) == [
        [name] for name, _ in COMMON_LICENSES
    ]
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("shingles", [5, 15, 105])
def test_lsh_finds_all_matches_at_threshold_and_verification_rejects_those_below(
    spark, shingles
):
    template = generate_unique_words(shingles + 2, "template")
    min_shingles = shingles * 4 // 5
    texts = [
        generate_unique_words(offset, offset)
        + template[: num_shared + 2]
        + generate_unique_words(600, num_shared)
        for num_shared in (min_shingles, min_shingles - 1)
        for offset in range(0, 600, 7)
    ]
    actual = collect_sorted_by_id(
        scan_licenses(corpus(spark, texts), [("own", " ".join(template))]), "licenses"
    )
    assert [[notice.containment for notice in notices] for notices in actual] == [
        [0.8]
    ] * 86 + [[]] * 86


def test_notice_spans_are_ordered_and_never_cross_documents(spark):
    text = (
        "Çà! All rights\nreserved. Released under the MIT License. All rights reserved"
    )
    actual = collect_sorted_by_id(
        scan_licenses(corpus(spark, [text, "all rights", "reserved"])), "licenses"
    )
    assert [text[notice.start : notice.end] for notice in actual[0]] == [
        "All rights\nreserved",
        "under the MIT License",
        "All rights reserved",
    ]
    assert actual[1:] == [[], []]


def test_detects_adjacent_notices_with_separate_spans(spark):
    cases = [
        (
            [first_name, second_name],
            " ".join([*generate_unique_words(offset, offset), first_text]),
            second_text,
        )
        for (first_name, first_text), (second_name, second_text) in product(
            COMMON_LICENSES, repeat=2
        )
        for offset in (0, 13)
    ]
    docs = corpus(
        spark, [f"{first_text}. {second_text}" for _, first_text, second_text in cases]
    )
    actual = collect_sorted_by_id(scan_licenses(docs), "licenses")
    assert names(actual) == [expected for expected, _, _ in cases]
    for (first_notice, second_notice), (_, first_text, _) in zip(actual, cases):
        assert first_notice.end <= len(first_text) < second_notice.start


def test_band_count_is_minimum_for_target_false_negative_rate():
    bands = required_band_count(0.2, 1e-6)
    assert (1 - 0.2**2) ** bands <= 1e-6 < (1 - 0.2**2) ** (bands - 1)
