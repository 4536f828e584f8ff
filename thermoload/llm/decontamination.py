"""Benchmark decontamination with spaced seeds.

After Ma, Tromp and Li, "PatternHunter" (2002), and Kucherov, Noé and Roytberg, "Multiseed lossless
filtration" (2005). A seed hashes the words at a mask's 1 positions and ignores those at its 0
positions, so it tolerates substitutions there. Corpus seeds are joined with benchmark seeds, and
each hit is verified by comparing the surrounding text word by word.

The set of masks is lossless: wherever the allowed substitutions fall in a window, some mask avoids
them all. An item shorter than a window that allows k substitutions is split into k + 1 segments,
each used as a seed. The join therefore has no false negatives.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoload.llm.batches import flat_map
from thermoload.llm.corpus import (
    KEY,
    Columns,
    attach_results,
    fields,
    select_keyed_texts,
    sanitized_text,
    exclude_keys,
)
from thermoload.llm.tokens import (
    GOLDEN_RATIO_64,
    HashIndex,
    Tokens,
    mix64,
    tokenize_alphanumeric,
    prefix_sums,
    spread,
)
from thermoload.runtime.scratch import materialize, materialize_with_size

log = logging.getLogger(__name__)

# The benchmark is sent to tasks in blocks of about this size; a block's index takes about 60 MB.
BLOCK_BYTES = 4 << 20
HIT_BATCH_SIZE = 1 << 15


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeedConfig:
    """Overlap criteria and the seed masks used to detect overlaps.

    An overlap is ``window`` consecutive words of an item, with at most ``substitutions`` replaced.
    A shorter item must match over its full length, with at most the same substitution rate.
    Items with fewer words than ``shortest_item`` are skipped, and their count is logged.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 1
    masks: tuple[str, ...] = ("11111101", "11110111", "11001001111")

    def __post_init__(self) -> None:
        if self.shortest_item < 1:
            raise ValueError("The shortest item must have a word.")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"The masks miss substitutions at the positions {replaced}."
                )

    def tolerance(self, lengths: np.ndarray) -> np.ndarray:
        """Return the number of substitutions allowed for item lengths of up to one window."""
        return lengths * self.substitutions // self.window


@dataclass(frozen=True)
class _BenchmarkIndex:
    ids: pa.Array
    hashes: np.ndarray
    bounds: np.ndarray
    # For each mask, an index from seed hash to starting word position.
    seeds: list[tuple[str, HashIndex]]


def _seed_hashes(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash the seed at each word position. Seeds that cross texts fail verification later."""
    seeds = np.zeros(max(len(word_hashes) - len(mask) + 1, 0), np.uint64)
    for offset in _mask_offsets(mask):
        seeds *= GOLDEN_RATIO_64
        seeds += word_hashes[offset : offset + len(seeds)]
    return mix64(seeds)


def _seed_starts(
    words: Tokens, rule: SpacedSeedConfig
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each mask with the start positions of its seeds in the benchmark items."""
    for mask in rule.masks:
        yield mask, np.arange(len(words.hashes) - len(mask) + 1)
    short_items = np.flatnonzero(
        (words.counts >= rule.shortest_item) & (words.counts < rule.window)
    )
    n_segments = rule.tolerance(words.counts[short_items]) + 1
    item_idx, segment_idx = spread(n_segments)
    widths = (words.counts[short_items] // n_segments)[item_idx]
    starts = words.bounds[short_items][item_idx] + segment_idx * widths
    for width in np.unique(widths).tolist():
        yield "1" * width, starts[widths == width]


def _build_benchmark_index(block: pa.Table, rule: SpacedSeedConfig) -> _BenchmarkIndex:
    words = tokenize_alphanumeric(block["text"].combine_chunks())
    if n_skipped := np.count_nonzero(words.counts < rule.shortest_item):
        log.warning(
            "%d of a block's %d items are too short to search.", n_skipped, len(block)
        )
    seeds = [
        (
            mask,
            HashIndex.of(
                _seed_hashes(words.hashes, mask)[starts], starts.astype(np.int32)
            ),
        )
        for mask, starts in _seed_starts(words, rule)
    ]
    return _BenchmarkIndex(
        block["item_id"].combine_chunks(), words.hashes, words.bounds, seeds
    )


def _iter_seed_hits(
    words: Tokens, items: _BenchmarkIndex, rule: SpacedSeedConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of corpus and benchmark word positions where matching seeds start."""
    for mask, index in items.seeds:
        doc_pos, index_starts, counts = index.locate(_seed_hashes(words.hashes, mask))
        offsets = prefix_sums(counts)
        for start in range(0, offsets[-1], HIT_BATCH_SIZE):
            hit_idx = np.arange(start, min(start + HIT_BATCH_SIZE, offsets[-1]))
            seed_idx = np.searchsorted(offsets, hit_idx, side="right") - 1
            yield doc_pos[seed_idx], index.values[
                index_starts[seed_idx] + hit_idx - offsets[seed_idx]
            ]


def _verify_hits(
    words: Tokens,
    items: _BenchmarkIndex,
    rule: SpacedSeedConfig,
    doc_pos: np.ndarray,
    item_pos: np.ndarray,
) -> np.ndarray:
    """Verify seed hits and return the matched words, encoded as ``item * total_words + position``."""
    doc_idx = words.text_of(doc_pos)
    item_idx = np.searchsorted(items.bounds, item_pos, side="right") - 1
    offsets = np.arange(1 - rule.window, rule.window)
    doc_pos = doc_pos[:, None] + offsets
    item_pos = item_pos[:, None] + offsets
    in_bounds = (doc_pos >= words.bounds[doc_idx, None]) & (
        doc_pos < words.bounds[doc_idx + 1, None]
    )
    in_bounds &= (item_pos >= items.bounds[item_idx, None]) & (
        item_pos < items.bounds[item_idx + 1, None]
    )
    is_match = in_bounds & (
        words.hashes.take(doc_pos, mode="clip")
        == items.hashes.take(item_pos, mode="clip")
    )

    match_counts = sliding_window_view(is_match, rule.window, axis=1).sum(axis=2)
    is_full_window = in_bounds[:, : rule.window] & in_bounds[:, rule.window - 1 :]
    is_overlap = is_full_window & (match_counts >= rule.window - rule.substitutions)
    is_covered = np.zeros_like(is_match)
    for shift in range(rule.window):
        is_covered[:, shift : shift + rule.window] |= is_overlap
    lengths = items.bounds[item_idx + 1] - items.bounds[item_idx]
    is_short = (lengths >= rule.shortest_item) & (lengths < rule.window)
    within_tolerance = is_match.sum(axis=1) >= lengths - rule.tolerance(lengths)
    is_covered[is_short & within_tolerance & (in_bounds.sum(axis=1) == lengths)] = True
    return (item_idx[:, None] * len(words.hashes) + doc_pos)[is_covered & is_match]


def _find_batch_overlaps(
    items: _BenchmarkIndex, rule: SpacedSeedConfig, text: pa.Array, *key: pa.Array
) -> Sequence:
    words = tokenize_alphanumeric(text)
    verified = (
        _verify_hits(words, items, rule, *hits)
        for hits in _iter_seed_hits(words, items, rule)
    )
    matches = reduce(np.union1d, verified, np.empty(0, np.int64))
    item_idx, positions = np.divmod(matches, max(len(words.hashes), 1))
    doc_idx = words.text_of(positions)

    is_span_start = (np.diff(item_idx, prepend=-1) != 0) | (
        np.diff(doc_idx, prepend=-1) != 0
    )
    is_span_start |= np.diff(positions, prepend=0) > rule.substitutions + 1
    first = np.flatnonzero(is_span_start)
    last = np.flatnonzero(np.roll(is_span_start, -1))
    return (
        *(column.take(doc_idx[first]) for column in key),
        *words.span(positions[first], positions[last]),
        items.ids.take(item_idx[first]),
        last - first + 1,
    )


def _find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: SpacedSeedConfig,
    block_bytes: int,
) -> DataFrame:
    """Return one row per overlap. The corpus is scanned once per benchmark block."""
    items_df = benchmark_df.select("item_id", sanitized_text().alias("text")).distinct()
    items_df, total_bytes = materialize_with_size(items_df, F.octet_length("text") + 8)
    n_blocks = max(math.ceil(total_bytes / block_bytes), 1)
    item_id_ddl = items_df.select("item_id").schema.toDDL()
    schema = f"id bigint, text_hash bigint, start bigint, end bigint, {item_id_ddl}, n_words bigint"

    def search_block(block_id: int) -> DataFrame:
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id
        )
        kernel = partial(
            _find_batch_overlaps, _build_benchmark_index(block_df.toArrow(), rule), rule
        )
        return materialize(flat_map(select_keyed_texts(docs_df), kernel, schema))

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: SpacedSeedConfig = SpacedSeedConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add each document's benchmark ``overlaps`` and a ``contaminated`` flag.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Words are alphanumeric runs, compared
    case-insensitively. Each overlap has its ``start`` and ``end`` offsets in the document (code
    points, end exclusive), the ``item_id``, and the number of matching words, ``n_words``.

    Null or empty texts on either side produce no overlaps, and neither does an empty benchmark.
    Items are deduplicated, item ids may be null, and duplicate rows get the same result. Other
    columns pass through unless a result column has the same name. Empty input gives empty output.
    """
    overlap = F.struct("start", "end", "item_id", "n_words")
    overlaps_df = (
        _find_overlaps(docs_df, benchmark_df, rule, block_bytes)
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_set(overlap)).alias("overlaps"))
    )

    def build_result(result_cols: Columns) -> Column:
        overlaps = result_cols["overlaps"]
        return fields(
            contaminated=overlaps.isNotNull(), overlaps=F.coalesce(overlaps, F.array())
        )

    return attach_results(docs_df, overlaps_df, build_result)


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: SpacedSeedConfig = SpacedSeedConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving the rest unchanged."""
    return exclude_keys(
        docs_df, _find_overlaps(docs_df, benchmark_df, rule, block_bytes)
    )
