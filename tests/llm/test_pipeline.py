import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coldframe.llm import bpe
from coldframe.llm.corpus import read_table, stored
from tests.llm.samples import (
    by_id,
    documents,
    apply_random_edits,
    generate_text,
    unruly,
)


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(1)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 100)
    benchmark_item = generate_text(rng, 30)
    texts = [original, original, apply_random_edits(rng, original, 2)]
    texts += [
        f"{generate_text(rng, 80)} <{passage}>",
        f"[{passage}] {generate_text(rng, 80)}",
        f"{generate_text(rng, 50)} {benchmark_item}",
    ]
    texts += [None, "", generate_text(rng, 20_000), "?"]
    # "grox" is a made-up insult.
    texts += [
        " grox ".join(generate_text(rng, 20) for _ in range(4)) for _ in range(20)
    ]
    texts += [generate_text(rng, 80) for _ in range(100)]
    corpus = documents(spark, texts).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    unruly(corpus).write.parquet(f"{tmp_path}/documents.parquet")
    corpus.selectExpr("doc_id", "int(doc_id BETWEEN 10 AND 29) AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents(spark, [benchmark_item, None]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    docs = input_df = read_table(spark, str(tmp_path), "documents")
    remaining_ids = set(range(len(texts)))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(10, 30), [1, 2], [], [5]]
    ):
        docs = stored(stage(spark, docs, str(tmp_path)))
        remaining_ids -= set(dropped_ids)
        assert docs.dtypes == input_df.dtypes
        assert sorted(row.doc_id for row in docs.collect()) == sorted(remaining_ids)

    expected = {
        doc_id: texts[doc_id] and texts[doc_id].replace(passage, "")
        for doc_id in remaining_ids
    }
    assert {row.doc_id: row.text for row in docs.collect()} == expected
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    tokenizer = bpe.load_tokenizer()
    token_rows = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {row.doc_id: row.text for row in token_rows} == {
        doc_id: text or "" for doc_id, text in expected.items()
    }
    assert all(
        row.ids == tokenizer.encode(row.text).ids and row.n_tokens == len(row.ids)
        for row in token_rows
    )


def test_removes_repeated_passages_over_50_words_regardless_of_byte_length(spark):
    over_limit, at_limit = (
        " ".join(f"{letter}{n}" for n in range(n_words))
        for letter, n_words in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {over_limit} two",
        f"three {over_limit} four",
        f"five {at_limit} six",
        f"seven {at_limit} eight",
    ]
    cleaned_df = corpus_pipeline.remove_repeated_passages(
        spark, documents(spark, texts), ""
    )
    assert [row.text for row in by_id(cleaned_df)] == [
        "one  two",
        "three  four",
        *texts[2:],
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    calls = []

    def drop_first(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id > 0")

    def fail_once(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(
            F.col("doc_id")
            > (F.raise_error("stopped") if calls.count("second") == 1 else 1)
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_first), ("second", fail_once)]
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    documents(spark, list("abcd")).write.parquet(f"{tmp_path}/documents.parquet")
    argv = ["--data", str(tmp_path), "--output", f"{tmp_path}/prepared [1]"]

    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv)
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(argv)
    capsys.readouterr()
    corpus_pipeline.main([*argv, "--resume"])
    assert calls == ["first", "second", "second"]
    output_lines = capsys.readouterr().out.splitlines()
    assert [line.partition(" in ")[0] for line in output_lines] == [
        "first: 3 documents",
        "second: 2 documents",
    ]


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
