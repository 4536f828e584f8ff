"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame

from tests import rows

SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "ku", "sa", "ti"],
    "bb": ["sch", "ung", "ei", "ter", "ö", "ach", "ber"],
    "cc": ["eau", "é", "oi", "que", "ment", "ou", "la"],
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_unique_words(count: int, seed: object) -> list[str]:
    """Generate random eight-letter words that are very unlikely to collide across seeds."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(count)
    ]


def generate_text(count: int, seed: object, lang: str = "aa") -> str:
    """Generate a text of ``count`` words in one of three synthetic languages."""
    rng = random.Random(str(seed))
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(count))
    return " ".join(map("".join, words))


def corpus(spark, texts: list) -> DataFrame:
    """Build a document DataFrame with IDs from 0. Each text may be a string or a list of words."""
    joined = [" ".join(text) if isinstance(text, list) else text for text in texts]
    return rows.table(
        spark, SCHEMA, [(n, text, "aa", "web") for n, text in enumerate(joined)]
    )


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect columns in ``doc_id`` order, as values for one column or tuples for several."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
