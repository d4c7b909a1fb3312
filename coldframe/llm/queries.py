"""Queries that run each corpus operator on a full table in a data directory and return easily comparable results.

The directory contains ``documents(doc_id, text, lang)``, ``labels(doc_id, quality, toxic)``,
``benchmark(item_id, text)``, ``pages(page_id, url, html)`` and ``embeddings(vec_id, embedding)``.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldframe.llm import (
    arrays,
    bpe,
    contamination,
    hamming,
    jaccard,
    language,
    licenses,
    quality,
    repeats,
    toxicity,
    warc,
)
from coldframe.llm.corpus import read_table, stored, materialize_result
from coldframe.sources.scratch import new_scratch_location

_QUERY_SAMPLE_INTERVAL = 20
_JUNK, _TOXIC_PROSE, _CLEAN_PROSE = range(3)


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Return a boolean column that flags documents held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds == fold).alias("held_out")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels and score every document."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scores = toxicity.score_toxicity(documents, model)
    return scores.select(
        "doc_id",
        held_out(),
        "score",
        predicted,
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bytes that substring deduplication removes from each document, and a digest of the rest.

    Repeated passages of over 50 words often fall below the byte threshold for removal, so the number of words in
    repeated passages is also reported.
    """
    documents = read_table(spark, data_dir, "documents")
    removal_stats = repeats.strip_repeated_bytes(documents).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    n_words = F.sum(F.col("end") - F.col("start")).alias("n_repeated_words")
    passage_stats = repeats.repeated_passages(documents).groupBy("doc_id").agg(n_words)
    joined = removal_stats.join(passage_stats, "doc_id", "left").fillna(
        {"n_repeated_words": 0}
    )
    return joined.withColumn("has_repeated_passage", F.col("n_repeated_words") > 0)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and of the decoded text."""

    @F.arrow_udf("string")
    def hash_token_ids(ids: pa.Array) -> pa.Array:
        ids_per_doc = np.split(
            ids.flatten().to_numpy().astype("<i4", copy=False),
            arrays.list_offsets(ids)[1:-1],
        )
        return pa.array(
            [hashlib.sha256(token_ids).hexdigest() for token_ids in ids_per_doc]
        )

    tokenizer = bpe.load_tokenizer()
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), tokenizer), tokenizer
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    return jaccard.find_duplicate_groups(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination, with a digest of the matched item IDs."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.measure_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives in scratch space, read them back and return the record metadata."""

    def run_round_trip() -> DataFrame:
        archive_dir = new_scratch_location(spark).path
        warc.write_archives(
            warc.deduplicate(read_table(spark, data_dir, "pages")), archive_dir
        )
        records = warc.resolve_revisits(
            stored(warc.read_archives(spark, archive_dir).drop("payload"))
        )
        return records.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )

    return materialize_result(spark, run_round_trip)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=4, fold=2)
    model = language.fit_languages(documents.filter(~is_held_out))
    return language.identify_languages(documents, model).select(
        "doc_id", is_held_out, "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, find its 10 nearest neighbours in the full table by Hamming distance on sign bits."""
    codes = hamming.binarize_embeddings(read_table(spark, data_dir, "embeddings"))
    return hamming.find_nearest_neighbours(
        codes.filter(F.col("vec_id") % _QUERY_SAMPLE_INTERVAL == 0), codes
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document on a scale derived from the quality and toxic labels: 0 junk, 1 toxic prose, 2 clean prose.

    ``score`` is the probability of a grade above junk, and ``keep`` is true when that probability is at least 0.5.
    """
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    prose_grade = F.when(F.col("toxic") == 1, _TOXIC_PROSE).otherwise(_CLEAN_PROSE)
    grade = F.when(F.col("quality") == 0, _JUNK).when(
        F.col("quality") == 1, prose_grade
    )
    model = quality.fit_quality(
        documents, labels.filter(~held_out()).select("doc_id", grade.alias("grade"))
    )
    scores = quality.score_quality(documents, model, min_grade=_TOXIC_PROSE)
    return scores.select(
        "doc_id",
        held_out(),
        "expected_grade",
        "score",
        (F.col("score") >= 0.5).alias("keep"),
    )
