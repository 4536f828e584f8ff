"""Document fingerprinting with context-triggered piecewise hashing.

Based on Kornblum, "Identifying almost identical files using context triggered piecewise hashing"
(DFRWS 2006). A rolling hash of the last seven bytes triggers a chunk boundary wherever it falls in
the lowest ``1 / block size`` of its range. Each chunk maps to one signature character, so an edit
changes only the characters of the affected chunks.

The fingerprint format is ``block size:signature:signature at twice the block size``. The block size
is the smallest of 3, 6, 12, ... that yields at most 64 chunks. Only the first occurrence of a
context triggers a boundary, so signatures never need truncating, even for repetitive text.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoload.llm.batches import make_struct_udf
from thermoload.llm.corpus import fields, expand_struct
from thermoload.llm.tokens import mix64, prefix_sums

CONTEXT_BYTES = 7
MIN_BLOCK_SIZE = 3
MAX_CHUNKS = 64
# Shorter signatures often match by chance, so their similarity is scaled down.
MIN_CHUNKS_FOR_FULL_SCORE = 7
SIGNATURE_ALPHABET = np.frombuffer(
    f"{string.ascii_letters}{string.digits}+/".encode(), np.uint8
)


def _choose_block_size(triggers: np.ndarray) -> int:
    ordered = np.sort(triggers)
    run_starts = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
    max_threshold = (
        int(ordered[run_starts[MAX_CHUNKS - 2]])
        if len(run_starts) >= MAX_CHUNKS - 1
        else 2**32
    )
    block_size = MIN_BLOCK_SIZE
    while 2**32 // block_size > max_threshold:
        block_size *= 2
    return block_size


def _compute_signature(
    triggers: np.ndarray, hash_sums: np.ndarray, block_size: int
) -> str:
    hits = np.flatnonzero(triggers[:-1] < 2**32 // block_size)
    boundaries = np.sort(hits[np.unique(triggers[hits], return_index=True)[1]]) + 1
    chunk_hashes = np.diff(
        hash_sums[np.concatenate([[0], boundaries, [len(triggers)]])]
    )
    return (
        SIGNATURE_ALPHABET[mix64(chunk_hashes + block_size) % len(SIGNATURE_ALPHABET)]
        .tobytes()
        .decode()
    )


def _compute_fingerprint(data: bytes) -> str:
    if not data:
        return f"{MIN_BLOCK_SIZE}::"
    byte_windows = np.ndarray(len(data), "<u8", bytes(7) + data, strides=(1,))
    rolling_hashes = mix64(byte_windows >> 8 * (8 - CONTEXT_BYTES))
    triggers = (rolling_hashes >> 32).astype(np.uint32)
    hash_sums = prefix_sums(rolling_hashes)
    block_size = _choose_block_size(triggers)
    return f"{block_size}:{_compute_signature(triggers, hash_sums, block_size)}:{_compute_signature(triggers, hash_sums, 2 * block_size)}"


def _fingerprint_batch(texts: pa.Array) -> tuple[list[str]]:
    return ([_compute_fingerprint(data) for data in texts.to_pylist()],)


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of the full text. Null and empty texts yield ``3::``."""
    data = F.coalesce(text.cast("binary"), F.lit(b""))
    return make_struct_udf(_fingerprint_batch, "fingerprint string")(data)[
        "fingerprint"
    ]


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column without a shuffle.

    The fingerprint depends only on the text, so duplicate rows get the same value. Null and empty
    texts get ``3::``. Signatures have at most 64 characters regardless of text length. Other columns
    pass through, an existing ``fingerprint`` is overwritten, and empty input gives empty output.
    """
    return expand_struct(docs, fields(fingerprint=fingerprint(F.col("text"))))


def _signature_similarity(*pairs: tuple[Column, Column]) -> Column:
    num_chunks = sum(
        F.greatest(F.length(left), F.length(right)) for left, right in pairs
    )
    edit_distance = sum(F.levenshtein(left, right) for left, right in pairs)
    return (num_chunks - edit_distance) / F.greatest(
        num_chunks, F.lit(MIN_CHUNKS_FOR_FULL_SCORE)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    The score is the normalized Levenshtein similarity of the signatures at their common block
    sizes. Identical fingerprints score 1, and those with no common block size score 0.
    """

    def parse_fingerprint(value: Column) -> tuple[Column, Column, Column]:
        block_size, fine, coarse = (
            F.split_part(value, F.lit(":"), F.lit(part)) for part in (1, 2, 3)
        )
        return block_size.try_cast("bigint"), fine, coarse

    left_block_size, left_fine, left_coarse = parse_fingerprint(left)
    right_block_size, right_fine, right_coarse = parse_fingerprint(right)
    combined_similarity = _signature_similarity(
        (left_fine, right_fine), (left_coarse, right_coarse)
    )
    return (
        F.when(left == right, 1.0)
        .when(left_block_size == right_block_size, combined_similarity)
        .when(
            left_block_size == 2 * right_block_size,
            _signature_similarity((left_fine, right_coarse)),
        )
        .when(
            2 * left_block_size == right_block_size,
            _signature_similarity((left_coarse, right_fine)),
        )
        .when(left != right, 0.0)
    )
