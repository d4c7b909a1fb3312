"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!!! ---",
    "one",
    "ÉCOLE école İK \U0001f600 日本語 x\x00y",
    "z" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key data row count size start end words ids score label spans block fit payload code first rank".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne su ta ri vo pé ün za qui dor bel".split()


def generate_text(rng: random.Random, n_words: int, syllables=_SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def words_of(
    text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def unruly(df: DataFrame) -> DataFrame:
    """Add edge cases that every operator must handle: duplicate rows, null ids and conflicting column names."""
    key = df.columns[0]
    subset_df = df.filter(F.col(key) % 4 == 1)
    combined_df = df.union(subset_df).union(subset_df.withColumn(key, F.lit(None)))
    return combined_df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's list index as its ``doc_id``."""
    ids_df = spark.range(len(texts), numPartitions=2).toDF("doc_id")
    return ids_df.withColumn(
        "text", F.lit(texts).cast("array<string>")[F.col("doc_id")]
    )


def by_id(df: DataFrame) -> list:
    """Collect rows sorted by the first column, asserting that it starts at 0 and has no gaps or duplicates."""
    sorted_rows = sorted(df.collect(), key=lambda row: row[0])
    assert [row[0] for row in sorted_rows] == list(range(len(sorted_rows)))
    return sorted_rows
