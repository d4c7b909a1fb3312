"""Benchmark decontamination: measure the overlap between training documents and benchmark items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldframe.llm.corpus import sanitized_text, stored, materialize_result
from coldframe.llm.postings import (
    build_index,
    document_lengths,
    find_phrases,
    extract_terms,
)
from coldframe.operators.joins import lookup_join

DEFAULT_WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = DEFAULT_WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Index the documents and search them for every sliding window of ``benchmark(item_id, text)``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. For each document,
    ``n_hit`` counts how many of its ``n_words`` are covered by a match, and ``item_ids`` lists the matching items in
    sorted order. A document is ``contaminated`` if it has a match and at least ``threshold_percent`` % of its words
    are covered. A match may contain up to ``slop`` inserted words.

    Null texts and texts without words never match. Items with a null id count towards ``n_hit`` but are not listed.
    """

    def build_report() -> DataFrame:
        index = stored(build_index(documents))
        windows = stored(_build_benchmark_windows(benchmark, window_words))
        matches = stored(find_phrases(index, windows, slop))
        report = (
            document_lengths(index)
            .join(_count_matched_words(matches), "doc_id", "left")
            .fillna({"n_hit": 0})
        )
        return report.join(
            _collect_matched_items(matches, windows), "doc_id", "left"
        ).withColumns(
            {
                "item_ids": F.coalesce("item_ids", F.array()),
                "contaminated": (F.col("n_hit") > 0)
                & (100 * F.col("n_hit") >= threshold_percent * F.col("n_words")),
            }
        )

    return materialize_result(documents.sparkSession, build_report)


def _build_benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Return ``(phrase_id, terms, item_ids)`` for each distinct window."""
    items = benchmark.select("item_id", extract_terms(sanitized_text()).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, size))
    )
    distinct_windows = (
        items.select("item_id", windows.alias("terms"))
        .groupBy("terms")
        .agg(F.collect_set("item_id"))
    )
    return distinct_windows.select(F.monotonically_increasing_id(), "*").toDF(
        "phrase_id", "terms", "item_ids"
    )


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by matches in each document, counting overlaps only once."""
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_rows)), F.lit(0)
    )
    return (
        matches.select("doc_id", newly_covered.alias("words"))
        .groupBy("doc_id")
        .agg(F.sum("words").alias("n_hit"))
    )


def _collect_matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    matches_with_items = lookup_join(
        matches, windows.select("phrase_id", "item_ids"), "phrase_id", spread=["doc_id"]
    )
    items = matches_with_items.select("doc_id", F.explode("item_ids").alias("item_id"))
    return items.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
