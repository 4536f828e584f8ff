"""Shingle sets and their fast similarity sketches.

Based on Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (FOCS 2017). Each of the first
``t`` rounds hashes every element into one of ``t`` bins. Another ``t`` rounds target one bin each,
so no bin stays empty. A bin keeps the minimum value from the first round that fills it. Two
sketches match in a bin with probability equal to the sets' Jaccard similarity, with the same
concentration as ``t`` independent MinHashes, but take ``O(t log t + n)`` steps instead of ``t n``.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermoload.llm.tokens import (
    mix64,
    prefix_sums,
    sequence_hashes,
    tokenize_whitespace,
    spread,
)

EMPTY_BIN = 2**64 - 1
# The high bits of a bin's value store the round number.
THROW_BITS = 16


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the count per text.

    ASCII letters are lowercased. A text with 1 to ``width`` words produces a single shingle.
    """
    words = tokenize_whitespace(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_indices, positions = spread(counts)
    starts = words.bounds[text_indices] + positions
    ends = np.minimum(starts + width, words.bounds[text_indices + 1])
    shingles = sequence_hashes(words.hashes, starts, ends)
    for start, end in pairwise(prefix_sums(counts)):
        shingles[start:end].sort()
    is_distinct = (positions == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )


def fast_sketches(
    elements: np.ndarray, set_sizes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute a sketch of ``num_bins`` values per set. Only empty sets yield :data:`EMPTY_BIN`."""
    sketches = np.full((len(set_sizes), num_bins), EMPTY_BIN, np.uint64)
    set_indices = np.repeat(np.arange(len(set_sizes)), set_sizes)
    next_round = 0
    while len(elements):
        # Later rounds can't change a filled bin, so run them in increasingly large batches.
        rounds = np.arange(
            next_round, min(next_round + next_round // 2 + 1, 2 * num_bins)
        )[:, None]
        hashes = mix64(elements ^ mix64(rounds))
        hashed_bins = (((hashes & 0xFFFFFFFF) * num_bins) >> 32).view(np.int64)
        flat_indices = set_indices * num_bins + np.where(
            rounds < num_bins, hashed_bins, rounds - num_bins
        )
        values = (rounds.astype(np.uint64) << (64 - THROW_BITS)) | (
            hashes >> THROW_BITS
        )
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())
        pending = (sketches == EMPTY_BIN).any(axis=1)[set_indices]
        elements = elements[pending]
        set_indices = set_indices[pending]
        next_round = next_round + len(rounds)
    return sketches


def band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Compute an LSH key for each band of each sketch. Different bands never share keys."""
    salted_hashes = mix64(sketches ^ mix64(np.arange(sketches.shape[1])))
    return salted_hashes.reshape(len(sketches), -1, rows_per_band).sum(axis=2)
