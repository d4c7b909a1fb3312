"""Prepare training tokens: toxicity filtering, document and passage deduplication, decontamination, then BPE.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. ``sf_dir`` is the data
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its
input columns. Rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Null or empty text
passes every filter and produces no tokens.

    spark-submit corpus_pipeline.py --data /data/corpus --output /data/prepared [--resume]
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldframe.llm import bpe, contamination, jaccard, repeats, toxicity
from coldframe.llm.corpus import (
    find_completed_attempt,
    deduplicate_by_key,
    read_table,
    materialize_once,
)
from coldframe.llm.queries import held_out
from coldframe.operators.joins import sparse_join
from coldframe.session import build_session
from coldframe.sources.files import Location
from coldframe.sources.scratch import new_scratch_location

# This many words of typical prose is about 320 bytes, so the byte threshold alone would miss many such passages.
PASSAGE_WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop documents that are more likely toxic than not."""
    model = toxicity.fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return _without(
        docs, jaccard.find_duplicate_groups(docs).filter("doc_id != component_id")
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or 51 words, drop emptied documents, and update ``n_chars``."""
    cleaned_df = repeats.remove_repeats(docs, min_words=PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    report_df = contamination.measure_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return _without(docs, report_df.filter("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and decoded ``text``."""
    tokenizer = bpe.load_tokenizer()
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    return decoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage.

    Each stage writes to its own subdirectory of ``output``, or of a scratch location by default. Existing results raise
    ``FileExistsError``, as they may come from different input. With ``resume``, the run continues from them instead.
    """
    output_dir = Location(spark, output) if output else new_scratch_location(spark)
    if not resume and any(
        find_completed_attempt(output_dir / name) for name, _ in STAGES
    ):
        raise FileExistsError(
            f"{output} holds results of an earlier run: resume it, or choose another folder"
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_once(output_dir / name, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print each stage's document count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="the folder for each stage's result"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that an earlier run finished there",
    )
    args = parser.parse_args(argv)

    spark = build_session()
    run(spark, args.data, args.output, args.resume)
    for name, _ in STAGES:
        stage_output = find_completed_attempt(Location(spark, args.output) / name)
        print(
            f"{name}: {spark.read.parquet(stage_output.pattern).count()} documents in {stage_output.path}"
        )


def _without(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    deduplicated_df = deduplicate_by_key(docs).select(
        "doc_id", F.struct("*").alias("row")
    )
    return sparse_join(
        deduplicated_df, rejected_df.select("doc_id"), "doc_id", "left_anti"
    ).select("row.*")


if __name__ == "__main__":
    main()
