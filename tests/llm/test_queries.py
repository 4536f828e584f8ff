"""Tests for the predefined queries on a sample dataset with added edge-case rows."""

import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.llm.texts import collect_sorted_by_id, split_words
from thermoload.llm import queries, statements

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "One",
    "one",
    "ÉÉ a",
    "éé A",
    "x " * 36,
    "12 34",
    "a b\x1fc",
]


@pytest.fixture(scope="module")
def data_dir(small, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    sample = pq.read_table(f"{small}/documents.parquet")
    edge_cases = [
        {"doc_id": 10**6 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    documents = pa.concat_tables(
        [sample, pa.Table.from_pylist(edge_cases, sample.schema)]
    )
    pq.write_table(documents.sort_by("doc_id"), corpus_dir / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{small}/benchmark.parquet"), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def documents(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet")


def run_reference_sql(query, documents):
    connection = duckdb.connect()
    connection.register("documents", documents)
    return connection.sql(query).to_arrow_table()


def assign_folds(documents):
    return [
        zlib.crc32(str(doc_id).encode()) % 5
        for doc_id in documents["doc_id"].to_pylist()
    ]


def get_texts(documents):
    return documents["text"].fill_null("").to_pylist()


def test_repeated_passages_match_reference_sql(spark, data_dir, documents):
    expected = run_reference_sql(statements.REPEATED_PASSAGES_SQL, documents)
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


def test_near_duplicate_groups_match_reference_sql(spark, data_dir, documents):
    expected = run_reference_sql(statements.NEAR_DUPLICATE_GROUPS_SQL, documents)
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir), expected)


def test_unigram_scores_match_reference_sql(spark, data_dir, documents):
    docs_with_split = documents.append_column(
        "held_out", [[fold == 1 for fold in assign_folds(documents)]]
    )
    scores = queries.language_model_scores(spark, data_dir).toArrow()
    assert_same_rows(
        scores.drop("score"),
        run_reference_sql(statements.UNIGRAM_SCORES_SQL, docs_with_split),
    )
    assert all(-30 * row["n_tokens"] < row["score"] < 0 for row in scores.to_pylist())


def test_license_notice_counts_match_regex_search(spark, data_dir, documents):
    expected = [
        len(re.findall("ed under |All rights reserved", text))
        for text in get_texts(documents)
    ]
    assert (
        collect_sorted_by_id(queries.license_notices(spark, data_dir), "n_notices")
        == expected
    )
    assert any(expected)


def test_source_mix_matches_corpus_size_and_approximates_targets(
    spark, data_dir, documents
):
    actual = collect_sorted_by_id(
        queries.source_mix(spark, data_dir), "source", "size", "target", "taken"
    )
    sizes = [len(split_words(text)) for text in get_texts(documents)]
    targets = {source: target for source, _, target, _ in actual}
    assert [size for _, size, _, _ in actual] == sizes
    assert sum(targets.values()) == pytest.approx(sum(sizes))
    for source, target in targets.items():
        source_rows = [
            (size, sampled_size)
            for name, size, _, sampled_size in actual
            if name == source
        ]
        assert (
            abs(sum(sampled_size for _, sampled_size in source_rows) - target)
            <= max(source_rows)[0] / 2
        )
        assert all(sampled_size <= 3 * size for size, sampled_size in source_rows)


def test_removes_lines_shared_by_at_least_five_documents(spark, data_dir, documents):
    def find_frequent_lines(texts):
        counts = Counter(
            line for text in texts for line in set(text.split("\n")) if line.strip()
        )
        return [line for line, count in counts.items() if count >= 5]

    cleaned_texts = collect_sorted_by_id(
        queries.boilerplate_lines(spark, data_dir), "kept_text"
    )
    assert find_frequent_lines(get_texts(documents)) and not find_frequent_lines(
        cleaned_texts
    )
    assert sum(map(len, cleaned_texts)) > 0.9 * sum(map(len, get_texts(documents)))


def test_sharding_reports_size_and_checksum_and_moves_rows_only_to_new_shard(
    spark, data_dir, documents
):
    result = queries.shard_assignment(spark, data_dir)
    actual = collect_sorted_by_id(result, "size", "text_crc32", "shard", "grown_shard")
    encoded = [text.encode() for text in get_texts(documents)]
    assert [row[:2] for row in actual] == [
        (len(data) + 1, zlib.crc32(data)) for data in encoded
    ]
    assert all(
        0 <= shard < 16 and reassigned_shard in (shard, 16)
        for _, _, shard, reassigned_shard in actual
    )


def test_identifies_language_of_held_out_documents(spark, data_dir, documents):
    predictions = collect_sorted_by_id(
        queries.document_languages(spark, data_dir), "held_out", "lang_pred"
    )
    assert [held_out for held_out, _ in predictions] == [
        fold == 0 for fold in assign_folds(documents)
    ]
    labels = documents["lang"].to_pylist()
    is_correct = [
        lang == label
        for (held_out, lang), label in zip(predictions, labels)
        if held_out and label
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_flags_documents_containing_benchmark_items_as_contaminated(
    spark, data_dir, documents
):
    items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    expected = [any(item in text for item in items) for text in get_texts(documents)]
    assert (
        collect_sorted_by_id(
            queries.benchmark_overlaps(spark, data_dir), "contaminated"
        )
        == expected
    )
    assert any(expected)
