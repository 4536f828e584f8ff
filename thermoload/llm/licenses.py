"""License detection using MinHash LSH over sliding windows, verified by shingle containment.

A notice is a small part of a document, so whole-document similarity would be too low to detect it.
Templates are therefore bucketed by length into *scales*. At each scale the text is split into
windows two strides long and one stride apart, so any occurrence no longer than a stride is fully
contained in some window.

A window of ``w`` shingles containing ``k`` of a template's ``m`` shingles has a Jaccard similarity
of at least ``k / (w + m - k)`` to it. This bound determines how many bands each scale needs for a
match to collide with the target probability. Candidate matches are then verified exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from thermoload.llm.batches import make_struct_udf
from thermoload.llm.corpus import sanitized_text, expand_struct
from thermoload.llm.license_templates import COMMON_LICENSES
from thermoload.llm.tokens import (
    HashIndex,
    Tokens,
    mix64,
    tokenize_alphanumeric,
    sequence_hashes,
)

SHINGLE_SIZE = 3
ROWS_PER_BAND = 2
# Inserted names and dates may make a notice longer than its template by this factor.
WINDOW_SCALE_FACTOR = 1.25
MAX_TEMPLATE_CHARS = 20_000_000
SHINGLE_BATCH_SIZE = 512

RESULT_SCHEMA = "licenses array<struct<license: string, containment: double, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class _Template:
    license: str
    shingles: np.ndarray
    # Number of occurrences of each shingle in the template text.
    counts: Counter[int]
    needed: int
    stride: int

    @property
    def least_similarity(self) -> float:
        return self.needed / (2 * self.stride + len(self.shingles) - self.needed)


@dataclass(frozen=True)
class _ScaleIndex:
    stride: int
    templates: list[_Template]
    permutations: np.ndarray
    bands: HashIndex
    shingles: HashIndex


@dataclass(frozen=True)
class _Match:
    text: int
    license: str
    shared: int
    containment: float
    places: np.ndarray


def required_band_count(similarity: float, miss_probability: float) -> int:
    """Return the number of LSH bands needed to meet ``miss_probability`` at the given similarity."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**ROWS_PER_BAND))
    )


def _hash_shingles(words: Tokens) -> np.ndarray:
    """Hash the shingle starting at each word. A text's trailing shingles extend into the next text."""
    starts = np.arange(max(len(words.hashes) - SHINGLE_SIZE + 1, 0))
    return sequence_hashes(words.hashes, starts, starts + SHINGLE_SIZE)


def _band_keys(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Compute each band's key by packing its two 32-bit MinHash values and hashing the result."""
    signature = np.full(len(permutations), 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
        odd_hashes = shingles[start : start + SHINGLE_BATCH_SIZE].astype(np.uint32) | 1
        signature = np.minimum(
            signature, np.multiply.outer(odd_hashes, permutations).min(axis=0)
        )
    return mix64(signature.view(np.uint64))


def _build_scale_indexes(
    license_texts: Iterable[tuple[str, str]],
    min_containment: float,
    miss_probability: float,
) -> list[_ScaleIndex]:
    templates_by_stride: dict[int, list[_Template]] = {}
    for name, text in license_texts:
        shingles = _hash_shingles(tokenize_alphanumeric(pa.array([text or ""])))
        unique_shingles = np.unique(shingles)
        if len(unique_shingles):
            min_stride = min(
                WINDOW_SCALE_FACTOR * len(shingles), 2 * len(unique_shingles)
            )
            stride = 2 ** math.ceil(math.log2(min_stride))
            min_overlap = math.ceil(round(min_containment * len(unique_shingles), 9))
            template = _Template(
                name, unique_shingles, Counter(shingles.tolist()), min_overlap, stride
            )
            templates_by_stride.setdefault(stride, []).append(template)

    scales = []
    for stride, templates in templates_by_stride.items():
        num_bands = required_band_count(
            min(t.least_similarity for t in templates), miss_probability
        )
        permutations = mix64(np.arange(num_bands * ROWS_PER_BAND)).astype(np.uint32) | 1
        keys = np.concatenate([_band_keys(t.shingles, permutations) for t in templates])
        band_index = HashIndex.of(keys, np.repeat(np.arange(len(templates)), num_bands))
        vocabulary = np.unique(np.concatenate([t.shingles for t in templates]))
        scales.append(
            _ScaleIndex(
                stride,
                templates,
                permutations,
                band_index,
                HashIndex.of(vocabulary, vocabulary),
            )
        )
    return scales


def _find_occurrences(template: _Template, window: np.ndarray) -> list[np.ndarray]:
    """Return the shingle positions of each template occurrence in a window. Occurrences may overlap.

    An occurrence can start at any contiguous run of template shingles. A later run that mostly
    duplicates shingles already matched is treated as part of another notice.
    """
    positions = np.flatnonzero(np.isin(window, template.shingles))
    if len(set(window[positions].tolist())) < template.needed:
        return []
    runs = np.split(positions, np.flatnonzero(np.diff(positions) > 1) + 1)
    counts_by_run = [Counter(window[run].tolist()) for run in runs]
    occurrences = []
    for first_run in range(len(runs)):
        matched_counts, matched_runs = Counter(), []
        for run, run_counts in zip(runs[first_run:], counts_by_run[first_run:]):
            num_new = sum(
                min(n, max(template.counts[s] - matched_counts[s], 0))
                for s, n in run_counts.items()
            )
            if not matched_runs or 2 * num_new > len(run):
                matched_counts.update(run_counts)
                matched_runs.append(run)
            elif len(matched_counts) >= template.needed:
                break
        if len(matched_counts) >= template.needed:
            occurrences.append(np.concatenate(matched_runs))
    # Runs that only reach the threshold when combined count as a single notice.
    return occurrences or [positions]


def _iter_matches(
    scale: _ScaleIndex, words: Tokens, shingles: np.ndarray
) -> Iterator[_Match]:
    # Skip MinHash for windows with no template shingles, since they can't collide with a template.
    hits = scale.shingles.locate(shingles)[0]
    text_starts = words.bounds[words.text_of(hits)]
    aligned_starts = hits - (hits - text_starts) % scale.stride
    starts = np.union1d(
        aligned_starts, np.maximum(aligned_starts - scale.stride, text_starts)
    )
    text_ids = words.text_of(starts)
    ends = np.minimum(
        starts + 2 * scale.stride, words.bounds[text_ids + 1] - SHINGLE_SIZE + 1
    )

    for text_id, start, end in zip(text_ids, starts, ends):
        if end <= start:
            continue
        window = shingles[start:end]
        for template_id in set(
            scale.bands.join(_band_keys(window, scale.permutations))[1].tolist()
        ):
            template = scale.templates[template_id]
            for positions in _find_occurrences(template, window):
                overlap = len(set(window[positions].tolist()))
                containment = overlap / len(template.shingles)
                yield _Match(
                    text_id, template.license, overlap, containment, start + positions
                )


def _scan_for_licenses(scales: list[_ScaleIndex], texts: pa.Array) -> Sequence:
    words = tokenize_alphanumeric(texts)
    shingles = _hash_shingles(words)
    matches = [
        match for scale in scales for match in _iter_matches(scale, words, shingles)
    ]
    matches.sort(key=lambda m: (-m.shared, -m.containment, np.ptp(m.places), m.license))

    is_covered = np.zeros(len(shingles), bool)
    notices_by_text = [[] for _ in range(len(texts))]
    for match in matches:
        if is_covered[match.places].mean() < 0.5:
            is_covered[match.places] = True
            start, end = words.span(
                match.places[0], match.places[-1] + SHINGLE_SIZE - 1
            )
            notices_by_text[match.text].append(
                (match.license, match.containment, int(start), int(end))
            )
    return (
        [sorted(notices, key=lambda notice: notice[2:]) for notices in notices_by_text],
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = COMMON_LICENSES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Add a ``licenses`` column listing each text's license notices in order, without a shuffle.

    ``templates`` contains (name, text) pairs; texts shorter than three words are ignored. A window
    matches if it contains at least ``min_containment`` of a template's three-word shingles, ignoring
    case and punctuation. The LSH false negative rate is at most ``miss_probability``. Each notice
    has ``license``, ``containment``, ``start`` and ``end`` fields (code points, end exclusive).
    Overlapping matches are resolved by most shared shingles, then highest containment, then shortest
    span, then license name. Adjacent notices are reported separately.

    Null and empty texts get an empty list, and duplicate rows get the same list. Other columns pass
    through, an existing ``licenses`` is overwritten, and empty input gives empty output.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "The containment and the probability must lie between 0 and 1."
        )
    if sum(len(text or "") for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Every task gets the templates: give at most {MAX_TEMPLATE_CHARS} chars."
        )
    scan_udf = make_struct_udf(
        partial(
            _scan_for_licenses,
            _build_scale_indexes(templates, min_containment, miss_probability),
        ),
        RESULT_SCHEMA,
    )
    return expand_struct(docs, scan_udf(sanitized_text()))
