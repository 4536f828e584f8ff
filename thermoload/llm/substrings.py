"""Substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences take every value
(Burkhardt and Kärkkäinen, CPM 2003). For any two copies of a passage, some offset below ``period``
puts both at cover positions. Two identical windows of ``w`` words therefore always share an
aligned *anchor* of ``w - period + 1`` words, and only anchors at cover positions need to be hashed
and shuffled: 5 for every 21 words. The windows that contain a shared anchor become duplicate
candidates, which are then verified with 128-bit hashes.

Both passes look for *unique* hashes and treat the rest as duplicates. This only needs an
aggregation with a map-side combine, so even a passage with a billion copies is never collected
or used as a join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.llm.batches import flat_map, make_struct_udf
from thermoload.llm.corpus import (
    KEY,
    attach_results,
    key_columns,
    select_keyed_texts,
    sanitized_text,
)
from thermoload.llm.tokens import (
    Tokens,
    prefix_sums,
    sequence_hashes,
    tokenize_whitespace,
)
from thermoload.runtime.scratch import materialize, releasing_shuffles

POSITION_SCHEMA = "id bigint, text_hash bigint, position int"
RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, kept_text string, "
    "removed_spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class AnchorConfig:
    """Minimum duplicate length in words, and the difference cover used to select anchors."""

    window: int = 35
    period: int = 21
    cover: tuple[int, ...] = (0, 1, 4, 14, 16)

    def __post_init__(self) -> None:
        if not 1 <= self.period <= self.window:
            raise ValueError(
                "The period must lie between 1 and the length of a window."
            )
        differences = {(a - b) % self.period for a in self.cover for b in self.cover}
        if len(differences) < self.period or not set(self.cover) <= set(
            range(self.period)
        ):
            raise ValueError(
                f"{self.cover} is no difference cover modulo {self.period}."
            )

    @property
    def anchor(self) -> int:
        """The number of words in an anchor."""
        return self.window - self.period + 1

    def anchors(self, words: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's text index and position, skipping texts shorter than a window."""
        text_indices, positions = words.windows(self.anchor)
        in_cover = np.isin(np.arange(self.period), self.cover)
        is_anchor = (
            in_cover[positions % self.period]
            & (words.counts >= self.window)[text_indices]
        )
        return text_indices[is_anchor], positions[is_anchor]


def _positions_to_mask(words: Tokens, positions: pa.Array) -> np.ndarray:
    """Convert per-text position lists to a boolean mask over all words."""
    counts = pc.list_value_length(positions).fill_null(0).to_numpy()
    mask = np.zeros(len(words.hashes), bool)
    mask[np.repeat(words.bounds[:-1], counts) + positions.flatten().to_numpy()] = True
    return mask


def _find_candidate_windows(
    rule: AnchorConfig, words: Tokens, lone_anchors: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and position of every window that contains a shared anchor."""
    text_indices, positions = rule.anchors(words)
    is_anchor = np.zeros(len(words.hashes), bool)
    is_anchor[words.bounds[text_indices] + positions] = True
    shared_prefix_sums = prefix_sums(
        is_anchor & ~_positions_to_mask(words, lone_anchors)
    )
    text_indices, positions = words.windows(rule.window)
    starts = words.bounds[text_indices] + positions
    is_candidate = shared_prefix_sums[starts + rule.period] > shared_prefix_sums[starts]
    return text_indices[is_candidate], positions[is_candidate]


def _hash_anchors(rule: AnchorConfig, text: pa.Array, *key: pa.Array) -> Sequence:
    words = tokenize_whitespace(text)
    text_indices, positions = rule.anchors(words)
    starts = words.bounds[text_indices] + positions
    hashes = sequence_hashes(words.hashes, starts, starts + rule.anchor).view(np.int64)
    return hashes, *(column.take(text_indices) for column in key), positions


def _hash_windows(
    rule: AnchorConfig, text: pa.Array, lone_anchors: pa.Array, *key: pa.Array
) -> Sequence:
    words = tokenize_whitespace(text)
    text_indices, positions = _find_candidate_windows(rule, words, lone_anchors)
    starts = words.bounds[text_indices] + positions
    hash_halves = (
        sequence_hashes(words.hashes, starts, starts + rule.window, variant).view(
            np.int64
        )
        for variant in (0, 1)
    )
    return *hash_halves, *(column.take(text_indices) for column in key), positions


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _remove_duplicate_spans(
    rule: AnchorConfig, text: pa.Array, lone_anchors: pa.Array, lone_windows: pa.Array
) -> Sequence:
    words = tokenize_whitespace(text)
    text_indices, positions = _find_candidate_windows(rule, words, lone_anchors)
    starts = words.bounds[text_indices] + positions
    is_duplicate = ~_positions_to_mask(words, lone_windows)[starts]
    text_indices = text_indices[is_duplicate]
    starts = starts[is_duplicate]

    is_span_start = (np.diff(text_indices, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > rule.window
    )
    first = starts[is_span_start]
    last = starts[np.roll(is_span_start, -1)] + rule.window - 1
    removed_counts = np.bincount(
        text_indices[is_span_start], last - first + 1, len(text)
    ).astype(np.int64)
    spans = [[] for _ in range(len(text))]
    for text_index, start, end in zip(
        text_indices[is_span_start], *words.span(first, last)
    ):
        spans[text_index].append((int(start), int(end)))
    kept_texts = [
        _remove_spans(doc_text, doc_spans)
        for doc_text, doc_spans in zip(text.to_pylist(), spans)
    ]
    return words.counts, removed_counts, kept_texts, spans


def _find_unique_positions(
    occurrences: DataFrame, hash_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Collect, per document, the positions whose hash occurs exactly once in the input."""
    location_aggs = (F.max(column).alias(column) for column in (*KEY, "position"))
    return (
        occurrences.groupBy(*hash_columns)
        .agg(F.count("*").alias("occurrences"), *location_aggs)
        .filter("occurrences = 1")
        .groupBy(*KEY)
        .agg(F.collect_list("position").alias(output_column))
    )


def remove_repeated_passages(
    docs: DataFrame, rule: AnchorConfig = AnchorConfig()
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including repeats within a document, and duplicates are detected on the original text.
    Adds ``n_words``, ``n_removed``, ``removed_spans`` (code point offsets, end exclusive) and
    ``kept_text``, which is the text without those spans.

    Nothing is removed from texts shorter than a window; a null text yields an empty ``kept_text``.
    Repeated rows count as duplicates regardless of their ids. Other columns pass through unless an
    output column has the same name, and an empty input produces an empty output.
    """
    anchors = flat_map(
        select_keyed_texts(docs),
        partial(_hash_anchors, rule),
        f"anchor bigint, {POSITION_SCHEMA}",
    )
    with releasing_shuffles(docs.sparkSession):
        lone_anchors = materialize(
            _find_unique_positions(anchors, ["anchor"], "lone_anchors")
        )

    docs_with_anchors = (
        attach_results(docs.select("doc_id", "text"), lone_anchors)
        .select(sanitized_text(), "lone_anchors", *key_columns().values())
        .toDF("text", "lone_anchors", *KEY)
    )
    windows = flat_map(
        docs_with_anchors,
        partial(_hash_windows, rule),
        f"high bigint, low bigint, {POSITION_SCHEMA}",
    )
    lone_windows = _find_unique_positions(windows, ["high", "low"], "lone_windows")

    deduplicate_udf = make_struct_udf(
        partial(_remove_duplicate_spans, rule), RESULT_SCHEMA
    )
    return attach_results(
        docs,
        lone_anchors.join(lone_windows, list(KEY), "full"),
        lambda result: deduplicate_udf(
            sanitized_text(), result["lone_anchors"], result["lone_windows"]
        ),
    )
