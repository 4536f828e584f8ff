"""Corpus pipeline: filter, deduplicate, decontaminate, mix and shard raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``benchmark`` tables. All stages except the last return unmodified rows of
``docs``, including any extra columns. Empty input yields empty output, and texts are never
truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoload.llm.corpus import read_benchmark, read_documents
from thermoload.llm.decontamination import decontaminate
from thermoload.llm.language import keep_languages, train_language_model
from thermoload.llm.mixing import mix_sources, assign_cyclic_weights
from thermoload.llm.near_duplicates import drop_near_duplicates
from thermoload.llm.queries import SHARDS, SOURCE_WEIGHTS
from thermoload.llm.sharding import assign_shards
from thermoload.runtime.scratch import materialize, releasing_shuffles


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the corpus's labelled languages.

    Drops texts that are null, contain no letters, use an unknown script or do not match the
    spelling of any trained language. A document's own ``lang`` may be null or wrong, but no
    document can be identified if the table has no labels at all.
    """
    return keep_languages(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by five-word shingle similarity (>= 0.8), keeping the lowest id per group.

    Null ids sort last, duplicate rows are kept once, and blank texts are never grouped.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match a 13-word window of a benchmark item with up to two substitutions.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, using source weights that cycle through 5, 2, 1.

    The word budget is the total word count of ``docs``. The null source sorts last, texts without
    words are dropped, and duplicate rows are sampled the same number of times.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Rows with the same id, including null, get the same shard but distinct slots. Copies of a
    document created by mixing are placed far apart within the shard.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
