"""Tests for jump consistent hashing, contiguous slot assignment and shard file round trips."""

import random
import re
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests import rows
from tests.llm.texts import SCHEMA, collect_sorted_by_id, corpus, get_physical_plan
from thermoload.llm.sharding import (
    assign_shards,
    jump_hash,
    shard_for_key,
    write_shards,
)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = (1, 2, 16, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    keys_df = rows.table(spark, "key bigint", [(key,) for key in keys])
    result_df = keys_df.select(
        *(jump_hash(F.col("key"), n).alias(f"of_{n}") for n in shard_counts)
    )
    assert rows.collect_tuples(result_df) == [
        tuple(reference_jump_hash(key, n) for n in shard_counts) for key in keys
    ]


def test_adding_a_shard_rebalances_evenly_and_only_moves_keys_to_the_new_shard(spark):
    shard_columns = (
        shard_for_key(F.col("id"), count).alias(f"of_{count}") for count in (16, 17)
    )
    assignments = rows.collect_tuples(spark.range(17_000).select(*shard_columns))
    assert all(after in (before, 16) for before, after in assignments)
    sizes = Counter(after for _, after in assignments)
    assert len(sizes) == 17 and all(880 < size < 1120 for size in sizes.values())


def test_slots_are_contiguous_with_a_hot_key_and_written_in_order(spark, tmp_path):
    docs_df = corpus(spark, [f"text {n % 700}" for n in range(900)])
    sharded_df = assign_shards(docs_df, 4, key=F.expr("if(doc_id < 300, NULL, doc_id)"))
    assignments = collect_sorted_by_id(sharded_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, n) for shard in range(4) for n in range(sizes[shard])
    ]
    assert len({shard for shard, _ in assignments[:300]}) == 1
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))

    stored = {}
    for entry in write_shards(
        sharded_df, str(tmp_path / "shards"), rows_per_file=50
    ).collect():
        ids = pq.ParquetFile(urlparse(entry.file).path).read()["doc_id"].to_pylist()
        assert len(ids) == entry.n_rows <= 50
        stored |= {
            doc_id: (entry.shard, entry.first_slot + n) for n, doc_id in enumerate(ids)
        }
    assert stored == dict(enumerate(assignments))


def test_slots_are_independent_of_partitioning(spark, setting):
    docs_df = corpus(spark, ["text"] * 300)
    expected = collect_sorted_by_id(assign_shards(docs_df, 2), "shard", "slot")
    setting("spark.sql.shuffle.partitions", 3)
    assert (
        collect_sorted_by_id(assign_shards(docs_df.repartition(5), 2), "shard", "slot")
        == expected
    )


def test_duplicate_rows_are_spaced_apart_within_a_shard(spark):
    records = [(n, f"text {n}", "aa", "web") for n in range(201)] * 3
    slots_by_doc = defaultdict(list)
    for doc_id, slot in rows.collect_tuples(
        assign_shards(rows.table(spark, SCHEMA, records), 1), "doc_id", "slot"
    ):
        slots_by_doc[doc_id].append(slot)
    assert sorted(slot for slots in slots_by_doc.values() for slot in slots) == list(
        range(603)
    )
    assert (
        min(
            b - a for slots in slots_by_doc.values() for a, b in pairwise(sorted(slots))
        )
        >= 603 // 8
    )


def test_heavily_duplicated_row_is_interleaved_regardless_of_partitioning(spark):
    records = [(n, f"text {n}", "aa", "web") for n in range(800)] + [(None,) * 4] * 400
    extra_cols = {
        name: F.lit("mine") for name in ("count", "_turn", "_part", "_before", "_total")
    }
    docs_df = rows.table(spark, SCHEMA, records).withColumns(extra_cols)

    def collect_ids_in_slot_order(df):
        sharded_df = assign_shards(df, 1, crowd_bytes=10_000)
        assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
        assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))
        sorted_rows = sorted(sharded_df.collect(), key=lambda row: row.slot)
        assert [row.slot for row in sorted_rows] == list(range(1200))
        assert {row[name] for row in sorted_rows for name in extra_cols} == {"mine"}
        return [row.doc_id for row in sorted_rows]

    ids = collect_ids_in_slot_order(docs_df)
    assert Counter(ids) == Counter(record[0] for record in records)
    assert max(len(list(run)) for _, run in groupby(ids)) < 12
    assert collect_ids_in_slot_order(docs_df.repartition(5)) == ids
