"""Predefined queries over the ``documents`` and ``benchmark`` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.llm.corpus import (
    WORD_PATTERN,
    read_benchmark,
    read_documents,
    sanitized_text,
)
from thermoload.llm.decontamination import find_contamination
from thermoload.llm.language import identify_languages, train_language_model
from thermoload.llm.licenses import scan_licenses
from thermoload.llm.line_templates import drop_template_lines
from thermoload.llm.mixing import plan_mix, assign_cyclic_weights
from thermoload.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from thermoload.llm.scoring import score_documents
from thermoload.llm.sharding import assign_shards, shard_for_key
from thermoload.llm.substrings import remove_repeated_passages

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
FOLDS = 5


def _is_in_fold(fold: int) -> Column:
    """Check whether a document hashes to the given fold out of five. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as 35-word repeats, and hash the remaining words."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    kept_words = F.array_join(
        F.regexp_extract_all("kept_text", F.lit(WORD_PATTERN), 0), " "
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with notice positions as JSON."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    license_names = F.array_join(
        F.array_sort(F.array_distinct("licenses.license")), " AND "
    )
    return scanned.select(
        "doc_id",
        F.size("licenses").cast("bigint").alias("n_notices"),
        F.nullif(license_names, F.lit("")).alias("licenses"),
        F.to_json("licenses").alias("notices"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in at least five documents."""
    cleaned = drop_template_lines(read_documents(spark, data_dir))
    n_dropped = F.size("dropped_lines").cast("bigint").alias("n_dropped")
    return cleaned.select("doc_id", "n_lines", n_dropped, "kept_text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on 80% of the corpus."""
    held_out = _is_in_fold(1)
    scored = score_documents(read_documents(spark, data_dir), train=~held_out)
    metric_cols = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scored.select("doc_id", held_out.alias("held_out"), *metric_cols)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using two-word shingles."""
    grouped = find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after scaling to 17."""
    docs = read_documents(spark, data_dir).withColumns(
        {
            "size": F.octet_length(sanitized_text()).cast("bigint") + 1,
            "text_crc32": F.crc32(sanitized_text()),
            "law": F.lit("key"),
        }
    )
    grown_shard = shard_for_key(F.col("doc_id"), SHARDS + 1).alias("grown_shard")
    return assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", grown_shard
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _is_in_fold(0)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlap counts and overlap positions as JSON."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(array_distinct(overlaps.item_id))) AS n_items",
        "aggregate(overlaps.n_words, 0L, (total, words) -> total + words) AS n_matching_words",
        "to_json(overlaps) AS overlaps",
    )
