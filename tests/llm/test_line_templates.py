"""Tests for line templates: masking, line removal and a brute-force reference for the tree."""

import random
import re
from collections import Counter, defaultdict

from tests import rows
from tests.llm.texts import (
    collect_sorted_by_id,
    corpus,
    generate_unique_words,
    get_physical_plan,
    split_words,
)
from thermoload.llm.line_templates import (
    TemplateTreeConfig,
    drop_template_lines,
    find_recurring_templates,
)
from thermoload.operators.joins import BROADCAST_LIMIT_SETTING


def mask_line(line):
    masked = [
        "<*>" if re.search("[0-9@]|://", word) else word for word in split_words(line)
    ]
    return tuple(masked if set(masked) - {"<*>"} else split_words(line))


def dropped_lines_by_brute_force(texts, min_documents):
    def max_mismatches(pattern):
        return max(min(len(pattern) // 3, len(pattern) - 4), 0)

    def get_branch_keys(pattern):
        suffix = pattern[2:]
        num_segments = max_mismatches(pattern) + 1
        bounds = [
            len(suffix) * segment // num_segments for segment in range(num_segments + 1)
        ]
        return [
            (len(pattern), pattern[:2], n, suffix[bounds[n] : bounds[n + 1]])
            for n in range(num_segments)
        ]

    def can_merge(pattern, centre):
        same_leaf = (len(pattern), pattern[:2]) == (len(centre), centre[:2])
        return same_leaf and sum(
            a != b for a, b in zip(pattern, centre)
        ) <= max_mismatches(pattern)

    masked_docs = [[mask_line(line) for line in text.split("\n")] for text in texts]
    branch_counts = Counter(
        key
        for lines in masked_docs
        for pattern in lines
        for key in get_branch_keys(pattern)
    )
    candidates = [
        {
            p
            for p in lines
            if p and max(map(branch_counts.get, get_branch_keys(p))) >= min_documents
        }
        for lines in masked_docs
    ]
    docs_by_pattern = defaultdict(set)
    for doc_id, lines in enumerate(candidates):
        for pattern in lines:
            docs_by_pattern[pattern].add(doc_id)
    dropped = set()
    for centre in docs_by_pattern:
        members = [pattern for pattern in docs_by_pattern if can_merge(pattern, centre)]
        if len(set().union(*map(docs_by_pattern.get, members))) >= min_documents:
            dropped.update(members)
    return [
        [i for i, pattern in enumerate(lines) if pattern in dropped]
        for lines in masked_docs
    ]


def replace_words(words, positions, seed):
    replacements = generate_unique_words(len(words), f"variant {seed}")
    return [replacements[i] if i in positions else word for i, word in enumerate(words)]


def test_unique_variants_match_frequent_templates_and_count_towards_rare_ones(spark):
    frequent, rare, too_rare = (
        generate_unique_words(11, seed) for seed in ("hot", "rare", "too rare")
    )
    to_drop = [frequent] * 5 + [replace_words(frequent, {i}, i) for i in range(2, 11)]
    to_drop += [replace_words(frequent, {2, 6, 10}, "three")]
    to_drop += [rare] * 2 + [replace_words(rare, {i}, i) for i in (2, 3, 5)]
    to_keep = [replace_words(frequent, {2, 3, 4, 5}, "four")]
    to_keep += [too_rare] * 2 + [replace_words(too_rare, {i}, i) for i in (2, 3)]
    docs = corpus(spark, to_drop + to_keep)
    dropped = collect_sorted_by_id(drop_template_lines(docs), "dropped_lines")
    assert dropped == [[0]] * len(to_drop) + [[]] * len(to_keep)


def test_longer_lines_allow_more_variable_fields(spark):
    footer = generate_unique_words(24, "footer")
    long_line = generate_unique_words(150, "long")
    to_drop = [replace_words(footer, {4, 9, 15, 21}, n) for n in range(5)]
    to_drop += [long_line] * 5 + [replace_words(long_line, range(2, 150, 3), "a third")]
    to_keep = [replace_words(long_line, range(2, 53), "more than a third")]
    dropped = collect_sorted_by_id(
        drop_template_lines(corpus(spark, to_drop + to_keep)), "dropped_lines"
    )
    assert dropped == [[0]] * len(to_drop) + [[]]


def test_masks_values_and_variable_fields_and_preserves_other_text(spark):
    # The addresses are synthetic test data.
    def make_page(n):
        name, topic, *body = generate_unique_words(9, n)
        return [
            f"Page {n} of 12 at https://example.org/{name} by {name}@example.org",
            f"Posted by {name} in the section {topic} with no comments",
            f"Posted by {' '.join(body)} comments",
            "",
            f"{n} {n * n}",
            "Only four documents say this" if n < 4 else "Accept  cookies\r",
            *(["One document says this often"] * 9 if n == 0 else []),
        ]

    docs = corpus(spark, ["\n".join(make_page(n)) for n in range(9)])
    result = drop_template_lines(docs)
    for n, (dropped, kept_text) in enumerate(
        collect_sorted_by_id(result, "dropped_lines", "kept_text")
    ):
        assert dropped == ([0, 1] if n < 4 else [0, 1, 5])
        assert kept_text == "\n".join(
            line for i, line in enumerate(make_page(n)) if i not in dropped
        )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    assert dict(rows.collect_tuples(find_recurring_templates(docs))) == {
        "Page <*> of <*> at <*> by <*>": 9,
        "Posted by <*> in the section <*> with no comments": 9,
        "Accept cookies": 5,
    }


def test_random_lines_match_brute_force_with_broadcast_disabled(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, 0)
    rng = random.Random(5)

    def generate_line():
        tokens = ["a", "b", "c", "d", "e", "7", "x9"]
        return " ".join(
            rng.choices(tokens, [20, 4, 1, 1, 1, 1, 1], k=rng.randrange(13))
        )

    texts = ["\n".join(generate_line() for _ in range(6)) for _ in range(300)]
    expected = dropped_lines_by_brute_force(texts, 3)
    result = drop_template_lines(
        corpus(spark, texts), TemplateTreeConfig(min_documents=3)
    )
    assert collect_sorted_by_id(result, "dropped_lines") == expected
    assert 300 < sum(map(len, expected)) < 1500
