"""Near-duplicate detection using banded LSH, verified against the full shingle sets.

Documents with identical sets collapse into one *node*, and nodes that match in a band share a
*bucket*. The connected components equal those of an all-pairs comparison within each bucket, but
the pairs are never materialized:

1. Each node is compared with the first node of its buckets, which connects most duplicate clusters.
2. If a bucket still spans multiple components, the nodes outside the largest component are compared
   with the whole bucket.

Both steps split large comparisons into tiles of bounded size, and each tile returns only the edges
that merge components. The cost of a duplicate cluster is therefore linear in its size. Only texts
that share buckets *without* being connected need all-pairs comparison, which uses matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoload.llm.batches import pack, make_struct_udf, unpack
from thermoload.llm.corpus import (
    KEY,
    MISSING_ID,
    attach_results,
    join_texts,
    select_keyed_texts,
    only,
    expand_struct,
    exclude_keys,
)
from thermoload.llm.sketches import band_keys, fast_sketches, shingle_sets
from thermoload.llm.tokens import prefix_sums
from thermoload.operators.components import connected_components
from thermoload.operators.joins import LookupTable, lookup_join, salted_join
from thermoload.runtime.scratch import (
    materialize,
    materialize_with_size,
    releasing_shuffles,
)

# Approximate total node weight per side of a tile. A node's weight is its shingle count plus a
# fixed overhead, which also bounds the number of small nodes.
MAX_TILE_WEIGHT = 1 << 17
NODE_WEIGHT = 256
SETS_PER_TASK = 50_000
SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH banding settings for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    rows_per_band: int = 5
    # False negative rate for a pair exactly at the threshold; it drops sharply above that.
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the probability must lie between 0 and 1."
            )
        if self.bands * self.rows_per_band > 4096:
            raise ValueError("So low a threshold needs fewer rows per band.")

    @property
    def bands(self) -> int:
        """Number of bands needed to achieve ``miss_probability``."""
        band_miss_prob = 1 - self.threshold**self.rows_per_band
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )


def _sketch_batch(rule: SimilarityConfig, texts: pa.Array) -> Sequence:
    shingles, sizes = shingle_sets(texts, rule.shingle_words)
    packed_sets = pack(shingles, prefix_sums(sizes))
    sketches = fast_sketches(shingles, sizes, rule.bands * rule.rows_per_band)
    keys = band_keys(sketches, rule.rows_per_band).view(np.int64)
    return (
        sizes,
        [blake2b(packed, digest_size=16).digest() for packed in packed_sets],
        list(keys),
    )


def _pack_shingle_sets(rule: SimilarityConfig, texts: pa.Array) -> Sequence:
    shingles, sizes = shingle_sets(texts, rule.shingle_words)
    return (pack(shingles, prefix_sums(sizes)),)


def _count_intersections(
    shingles: np.ndarray, sizes: np.ndarray, probes: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each probe-member pair using incidence matrix products."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_run_start = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    width = int(is_run_start[is_shared].sum())

    counts = np.zeros((len(probes), len(members)), np.int64)
    for start in range(0, width, SHINGLE_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + SHINGLE_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sizes), min(SHINGLE_BATCH_SIZE, width - start)), np.float32
        )
        incidence[set_ids[batch], columns[batch] - start] = 1
        counts += (incidence[probes] @ incidence[members].T).astype(np.int64)
    return counts


def _find_component_roots(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest vertex id in each vertex's connected component."""
    roots = np.arange(num_vertices)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_tile_edges(threshold: Fraction, tile: pa.Table) -> pa.Table:
    shingles, sizes = unpack(tile["shingles"], np.uint64)
    probes, members = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("probe", "member")
    )
    intersection_sizes = _count_intersections(shingles, sizes, probes, members)
    union_sizes = sizes[probes, None] + sizes[members] - intersection_sizes
    left, right = np.nonzero(
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )

    labels, vertices = np.unique(tile["component"].to_numpy(), return_inverse=True)
    merged = labels[
        _find_component_roots(
            len(labels), vertices[probes[left]], vertices[members[right]]
        )
    ]
    return pa.table({"a": labels[merged != labels], "b": merged[merged != labels]})


def _assign_tiles(groups: DataFrame, tile_weight: int) -> DataFrame:
    """Partition each ``group`` so that every probe-member pair falls in exactly one ``tile``."""

    def count_blocks(condition: Column) -> Column:
        weight = F.sum(F.when(condition, F.col("n_shingles") + NODE_WEIGHT))
        return F.least(F.ceil(weight / tile_weight), F.count_if(condition))

    is_probe = F.col("probe")
    grid_sizes = groups.groupBy("group").agg(
        count_blocks(is_probe).alias("rows"), count_blocks(F.lit(True)).alias("columns")
    )
    with_grid_sizes = lookup_join(
        groups, grid_sizes.filter("columns > 1"), ["group"], "left"
    )
    num_rows, num_columns = (F.coalesce(name, F.lit(1)) for name in ("rows", "columns"))
    row_start = F.pmod(F.xxhash64("node"), num_rows) * num_columns
    column_index = F.pmod(F.xxhash64("node"), num_columns)
    column_tiles = F.sequence(column_index, num_rows * num_columns - 1, num_columns)
    row_tiles = F.sequence(row_start, row_start + num_columns - 1)
    tiles = F.when(is_probe, F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return with_grid_sizes.withColumn("tile", F.explode(tiles)).select(
        "group",
        "tile",
        "node",
        "component",
        (
            is_probe & F.col("tile").between(row_start, row_start + num_columns - 1)
        ).alias("probe"),
        (F.col("tile") % num_columns == column_index).alias("member"),
    )


def _find_component_merges(
    groups: DataFrame,
    node_shingles: DataFrame,
    rule: SimilarityConfig,
    tile_weight: int,
) -> DataFrame:
    """Compare each group's probes with all its nodes and map ``component`` to its merged label."""
    groups, row_count = materialize_with_size(groups)
    if not row_count:
        return groups.selectExpr("component", "component AS merged")
    threshold = Fraction(rule.threshold).limit_denominator(10**6)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(threshold, tile)

    tiles = salted_join(
        _assign_tiles(groups, tile_weight),
        node_shingles,
        ["node"],
        rows_per_task=SETS_PER_TASK,
    )
    edges = tiles.groupBy("group", "tile").applyInArrow(
        verify_tile, "a bigint, b bigint"
    )
    return connected_components(edges).toDF("component", "merged")


def _relabel_components(labels: DataFrame, merges: DataFrame) -> DataFrame:
    joined = lookup_join(labels, merges, ["component"], "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the nodes of each multi-node ``bucket``, with its smallest node id as ``first``."""
    entries = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("first"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    return lookup_join(entries, shared_buckets.drop("nodes"), ["bucket"])


def _group_by_first_node(buckets: DataFrame) -> DataFrame:
    """Combine buckets with the same first node into one group, with that node as the only probe."""
    return buckets.selectExpr(
        "first AS group",
        "node",
        "n_shingles",
        "node AS component",
        "node = first AS probe",
    ).distinct()


def _find_unresolved_buckets(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return groups for the buckets whose nodes, excluding the first, span multiple components.

    Buckets with the same first node and largest component mostly repeat the same nodes, once per
    band. They are combined into one group, so a group covers at most one bucket per band.
    """
    members = materialize(buckets.filter("node != first").join(labels, "node"))
    largest_component = F.min_by("component", F.struct(-F.col("count"), "component"))
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component.alias("largest"), F.count("*").alias("components"))
        .filter("components > 1")
    )
    group_expr = "xxhash64(first, largest) AS group"
    probe_expr = "component != largest AS probe"
    candidates = lookup_join(members, unresolved_buckets, ["bucket"])
    return candidates.selectExpr(
        group_expr, "node", "n_shingles", "component", probe_expr
    ).distinct()


def _find_components(
    nodes: DataFrame, texts: DataFrame, rule: SimilarityConfig, tile_weight: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares a bucket with another node."""
    buckets = materialize(_find_candidate_buckets(nodes))
    candidates = nodes.join(buckets.select("node").distinct(), "node").select(
        "node", "first.*"
    )
    lookup = LookupTable.of(candidates)
    joined = (
        lookup.join(texts, KEY) if lookup.is_small else join_texts(texts, lookup.rows)
    )
    node_texts = joined.select("node", "text").distinct()
    packed_shingles = make_struct_udf(
        partial(_pack_shingle_sets, rule), "shingles binary"
    )("text")["shingles"]
    node_shingles = materialize(
        node_texts.select("node", packed_shingles.alias("shingles"))
    )

    labels = node_shingles.selectExpr("node", "node AS component")
    labels = _relabel_components(
        labels,
        _find_component_merges(
            _group_by_first_node(buckets), node_shingles, rule, tile_weight
        ),
    )
    return _relabel_components(
        labels,
        _find_component_merges(
            _find_unresolved_buckets(buckets, labels), node_shingles, rule, tile_weight
        ),
    )


def _classify(docs: DataFrame, rule: SimilarityConfig, tile_weight: int) -> DataFrame:
    """Return the row count and :func:`find_near_duplicates` output columns per document key."""
    texts = select_keyed_texts(docs)
    schema = "n_shingles bigint, digest binary, bands array<bigint>"
    sketch_udf = make_struct_udf(partial(_sketch_batch, rule), schema)
    with releasing_shuffles(docs.sparkSession):
        sketches = materialize(expand_struct(texts, sketch_udf("text")).drop("text"))
        # Materialize the generated node ids so that task retries can't change them.
        nodes = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles", "bands")
            .agg(F.min(F.struct(*KEY)).alias("first"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        labels = _find_components(nodes, texts, rule, tile_weight)
        labeled_nodes = materialize(
            nodes.join(labels, "node", "left")
            .filter("copies > 1 OR component IS NOT NULL")
            .select(
                "digest", "first", F.coalesce("component", "node").alias("component")
            )
        )
    canonical_keys = labeled_nodes.groupBy("component").agg(
        F.min("first").alias("first")
    )
    canonical_keys = canonical_keys.select("component", "first.*").toDF(
        "component", "first_id", "first_hash"
    )
    canonical_by_digest = lookup_join(
        labeled_nodes.drop("first"), canonical_keys, ["component"]
    ).drop("component")
    key_counts = sketches.groupBy(*KEY, "digest", "n_shingles").agg(
        F.count("*").alias("n_rows")
    )
    return lookup_join(key_counts, canonical_by_digest, ["digest"], "left").select(
        *KEY,
        "n_rows",
        "n_shingles",
        F.nullif(F.coalesce("first_id", "id"), F.lit(MISSING_ID)).alias("component_id"),
        F.expr("first_id IS NULL OR (first_id = id AND first_hash = text_hash)").alias(
            "kept"
        ),
    )


def find_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    tile_weight: int = MAX_TILE_WEIGHT,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and a ``kept`` flag marking canonical documents.

    Two documents share an edge if the Jaccard similarity of their shingle sets meets the threshold.
    Each connected component is identified by its smallest ``doc_id``, and that document is kept.

    Null and blank texts have no shingles and never match. Null ids sort last, and different texts
    with the same id are ordered by hash. Rows with the same id and text get the same result. Other
    columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    return attach_results(docs, _classify(docs, rule, tile_weight).drop("n_rows"))


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    tile_weight: int = MAX_TILE_WEIGHT,
) -> DataFrame:
    """Return one unchanged row for each document that :func:`find_near_duplicates` keeps."""
    duplicate_keys = materialize(
        _classify(docs, rule, tile_weight).filter("NOT kept OR n_rows > 1")
    )
    unique_docs = exclude_keys(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    duplicate_groups = only(docs, repeated_keys).groupBy(
        "doc_id", F.coalesce("text", F.lit(""))
    )
    return unique_docs.union(
        duplicate_groups.agg(F.first(F.struct("*")).alias("row")).select("row.*")
    )
