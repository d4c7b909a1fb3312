"""Shared Spark helpers for cleaning inputs, sampling training data and materializing intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldframe.sources.files import Location
from coldframe.sources.scratch import materialize, new_scratch_location, scratch_scope

# Spark defaults to 64 MB per batch, and each task holds several copies off-heap and as many again in Python.
_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "8000000")
_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``order_col`` value for each key.

    The duplicate check reads only the key column, so full rows are shuffled only if there are duplicates.
    """
    keyed_df = df.filter(F.isnotnull(key))
    row_count, distinct_count = keyed_df.agg(
        F.count(key), F.count_distinct(key)
    ).first()
    if row_count == distinct_count:
        return keyed_df
    return (
        keyed_df.groupBy(key)
        .agg(F.max_by(F.struct("*"), F.struct(order_col)).alias("row"))
        .select("row.*")
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured. The limit stays set because results are evaluated lazily."""
    conf_key, max_bytes = _ARROW_BATCH_BYTES_CONF
    spark.conf.set(conf_key, spark.conf.get(conf_key, max_bytes))


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, its `sanitized_text` and any extra columns, deduplicated by ``doc_id``."""
    limit_arrow_batch_size(documents.sparkSession)
    return deduplicate_by_key(
        documents.select(
            F.col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_cols
        )
    )


def sample_training_labels(
    corpus: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``(doc_id, label)`` for labelled corpus documents, deterministically sampled to at most ``max_rows``."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    ).dropna()
    corpus_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(corpus, "doc_id", "left_semi")
    )
    return corpus_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def stored(df: DataFrame, location: Location | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files on the executors."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _WRITE_CONF}
    try:
        for name, value in _WRITE_CONF.items():
            conf.set(name, value)
        return materialize(df, location)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def materialize_result(
    spark: SparkSession,
    build_df: Callable[[], DataFrame],
    location: Location | None = None,
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    location = location or new_scratch_location(spark)
    with scratch_scope(spark):
        return stored(build_df(), location)


def find_completed_attempt(directory: Location) -> Location | None:
    """Return the location of a completed `materialize_once` attempt under the directory, or None."""
    markers = directory.glob("attempt-*/_SUCCESS")
    return (
        Location(directory.spark, markers[0].removesuffix("/_SUCCESS"))
        if markers
        else None
    )


def materialize_once(
    directory: Location, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` under the directory, or reuse the output of a completed earlier run.

    Each attempt writes to its own subdirectory, so partial output from an interrupted run is neither read nor deleted.
    """
    if completed_attempt := find_completed_attempt(directory):
        return directory.spark.read.parquet(completed_attempt.pattern)
    return materialize_result(
        directory.spark, build_df, directory / f"attempt-{uuid.uuid4().hex}"
    )
