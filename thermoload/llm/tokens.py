"""Batch tokenization into flat NumPy arrays, and hashing of tokens and token sequences."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=sums[1:])
    return sums


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into all index pairs ``(i, j)`` with ``j < counts[i]``, in order."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - prefix_sums(counts)[group_indices],
    )


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, variant: int = 0
) -> np.ndarray:
    """Compute a polynomial hash of each ``hashes[start:end]``. Variants 0 and 1 are independent."""
    base = MULTIPLIERS[variant]
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverses = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    sums = prefix_sums(hashes * powers)
    return mix64((sums[ends] - sums[starts]) * inverses[starts])


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, stored in flat arrays."""

    # The code points of all texts, with zeros around and between tokens.
    symbols: np.ndarray
    # Start offset of each text in ``symbols``.
    origins: np.ndarray
    # Start and end offsets of each token in ``symbols``, and its 64-bit hash.
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    # Text ``i`` has the tokens ``bounds[i]:bounds[i + 1]``.
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given token."""
        return np.searchsorted(self.bounds, token_indices, side="right") - 1

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and position of every sliding window of ``width`` tokens."""
        return spread(np.maximum(self.counts - width + 1, 0))

    def span(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the code point range of tokens ``first`` through ``last`` within their text."""
        text_starts = self.origins[self.text_of(first)]
        return self.starts[first] - text_starts, self.ends[last] - text_starts


def _tokenize(
    texts: pa.Array, is_token_char: Callable[[np.ndarray], np.ndarray]
) -> Tokens:
    strings = texts.to_pylist()
    code_points = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
    in_token = is_token_char(np.arange(code_points.max() + 1, dtype="<u4")).take(
        code_points
    )
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()

    # Multilinear hashing: each position within a token has its own random multiplier.
    segment_starts = np.concatenate([[0], starts])
    positions = np.arange(len(code_points))
    positions -= np.repeat(
        segment_starts, np.diff(segment_starts, append=len(code_points))
    )
    terms = mix64(np.arange(positions.max() + 1)).take(positions)
    terms *= code_points + 1
    sums = prefix_sums(terms)

    text_starts = (
        prefix_sums(np.array([len(text) + 1 for text in strings], np.int64)) + 1
    )
    hashes = mix64(sums[ends] - sums[starts])
    bounds = np.searchsorted(starts, text_starts)
    return Tokens(
        code_points * in_token, text_starts[:-1], starts, ends, hashes, bounds
    )


def tokenize_whitespace(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace, without normalization."""
    return _tokenize(
        texts, lambda codes: (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    )


def tokenize_alphanumeric(texts: pa.Array) -> Tokens:
    """Split texts into lowercase runs of Unicode letters and digits."""
    return _tokenize(
        pc.utf8_lower(texts), lambda codes: np.strings.isalnum(codes.view("<U1"))
    )


def tokenize_alphabetic(texts: pa.Array) -> Tokens:
    """Split texts into lowercase runs of Unicode letters."""
    return _tokenize(
        pc.utf8_lower(texts), lambda codes: np.strings.isalpha(codes.view("<U1"))
    )


@dataclass(frozen=True)
class HashIndex:
    """The build side of a task-local hash join, mapping non-unique 64-bit keys to values."""

    keys: np.ndarray
    values: np.ndarray
    # Prefilter on the keys' low bits. Most probes miss, and this lets them skip the binary search.
    occupied: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashIndex:
        """Index ``values`` by ``keys``, which should be uniformly distributed hashes."""
        order = np.argsort(keys, kind="stable")
        occupied = np.zeros(8 << len(keys).bit_length(), bool)
        occupied[keys & (len(occupied) - 1)] = True
        return cls(keys[order], values[order], occupied)

    def locate(
        self, probe_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, first entry offset and match count of each matching probe key."""
        slots = (probe_keys & (len(self.occupied) - 1)).view(np.int64)
        candidates = np.flatnonzero(self.occupied.take(slots))
        starts = np.searchsorted(self.keys, probe_keys[candidates], side="left")
        counts = (
            np.searchsorted(self.keys, probe_keys[candidates], side="right") - starts
        )
        has_match = counts > 0
        return candidates[has_match], starts[has_match], counts[has_match]

    def join(self, probe_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe index and build-side value of every match."""
        probe_indices, starts, counts = self.locate(probe_keys)
        group_indices, offsets = spread(counts)
        return (
            probe_indices[group_indices],
            self.values[starts[group_indices] + offsets],
        )
