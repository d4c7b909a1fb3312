"""Tests for the built-in queries on sample and empty tables."""

import random
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from coldframe.llm import bpe, queries, queries_sql
from coldframe.llm.corpus import read_table
from tests.llm.samples import by_id, documents, generate_text
from tests.llm.test_repeats import brute_force_repeats, brute_force_passages

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
SQL_BY_QUERY = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.license_notices: queries_sql.LICENSE_PHRASES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
}
QUERIES_WITHOUT_SQL = [
    queries.toxicity_scores,
    queries.repeated_text,
    queries.token_round_trip,
    queries.document_languages,
    queries.quality_grades,
]


def read_sample_texts(data_dir):
    return (
        pq.read_table(data_dir / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_root, query):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(
                str(data_root / "sf0.01" / f"{name}.parquet")
            ).create_view(name)
        expected = conn.sql(SQL_BY_QUERY[query])
        actual_df = query(spark, str(data_root / "sf0.01")).select(expected.columns)
        assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())


def test_repeated_text_matches_brute_force(spark, data_root):
    texts = read_sample_texts(data_root / "sf0.001")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, (text, (spans, remaining)) in enumerate(
            zip(texts, brute_force_repeats(texts, 400))
        )
    ]
    repeated_word_counts = [
        sum(end - start for start, end in spans)
        for spans in brute_force_passages(texts, 51)
    ]
    expected = [
        (*row, count, count > 0) for row, count in zip(expected, repeated_word_counts)
    ]
    assert by_id(queries.repeated_text(spark, str(data_root / "sf0.001"))) == expected


def test_repeated_passage_below_min_bytes_is_reported_but_not_removed(spark, tmp_path):
    rng = random.Random(9)
    at_min = generate_text(rng, 51)
    below_min = generate_text(rng, 50)
    long_text = generate_text(rng, 100)
    texts = [
        f"a {at_min} b",
        f"c {at_min}",
        f"d {below_min} e",
        f"f {below_min} g",
        long_text,
        long_text,
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = by_id(queries.repeated_text(spark, str(tmp_path)))
    expected = (
        [(0, 51, True)] * 2
        + [(0, 0, False)] * 2
        + [(len(long_text.encode()), 100, True)] * 2
        + [(0, 0, False)]
    )
    assert [
        (row.n_removed, row.n_repeated_words, row.has_repeated_passage) for row in rows
    ] == expected


def test_tokens_match_tokenizer_library(spark, data_root):
    texts = read_sample_texts(data_root / "sf0.01")
    encodings = bpe.load_tokenizer().encode_batch(texts, add_special_tokens=False)
    expected = [
        (
            doc_id,
            len(tokens),
            sha256(np.array(tokens.ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, (text, tokens) in enumerate(zip(texts, encodings))
    ]
    assert by_id(queries.token_round_trip(spark, str(data_root / "sf0.01"))) == expected


@pytest.mark.parametrize(
    "query, table, truth, answer, floor",
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.9),
        (queries.quality_grades, "labels", "quality", "int(keep)", 0.9),
        (queries.document_languages, "documents", "lang", "lang_pred", 0.98),
    ],
)
def test_held_out_recall_meets_minimum_for_every_class(
    spark, data_root, query, table, truth, answer, floor
):
    data_dir = str(data_root / "sf0.1")
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, table), "doc_id")
    )
    recalls = dict(
        held_out_df.selectExpr(truth, f"int({truth} = {answer}) AS hit")
        .groupBy(truth)
        .avg("hit")
        .collect()
    )
    assert min(recalls.values()) >= floor, recalls


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
