import random

import pytest

from coldframe.llm import contamination, postings
from coldframe.llm.corpus import stored
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    unruly,
    words_of,
)


def find_earliest_match_end(words, phrase, start, slop):
    end = start
    for term in phrase:
        if term not in words[end : start + len(phrase) + slop]:
            return None
        end = words.index(term, end) + 1
    return end if phrase and words[start] == phrase[0] else None


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_matches_brute_force(spark, slop, request):
    if slop:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(slop)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 40,
        *(" ".join(rng.choices("aaabbcde", k=rng.randrange(40))) for _ in range(30)),
    ]
    phrases = [
        [],
        ["a", "unseen"],
        ["one"],
        ["a"] * 13,
        *(rng.choices("abcde", k=rng.randint(1, 5)) for _ in range(40)),
    ]
    expected = [
        (doc_id, phrase_id, start, end)
        for doc_id, words in enumerate(map(words_of, texts))
        for phrase_id, phrase in enumerate(phrases)
        for start in range(len(words))
        if (end := find_earliest_match_end(words, phrase, start, slop))
    ]
    index_df = stored(postings.build_index(documents(spark, texts), segment_bytes=300))
    phrases_df = spark.createDataFrame(
        enumerate([*phrases, None, ["a", None]]), "phrase_id long, terms array<string>"
    )
    assert (
        sorted(
            map(
                tuple,
                postings.find_phrases(
                    index_df, stored(phrases_df), slop, block_terms=50
                ).collect(),
            )
        )
        == expected
    )


def test_reports_hit_counts_and_matched_items_and_applies_threshold(spark):
    rng = random.Random(1)
    item_words = [f"q{n}" for n in range(20)]
    ngram = " ".join(item_words[2:15])
    items = [
        (10, " ".join(item_words)),
        (9, ngram.upper()),
        (9, ngram),
        (3, "Short, item!"),
        (None, "nameless"),
        (4, None),
        (5, "?"),
    ]
    texts = [
        f"{' '.join(item_words)} short item",
        f"{ngram} {generate_text(rng, 247)}",
        f"{ngram} {generate_text(rng, 248)}",
        " ".join(item_words[:12]),
        f"{generate_text(rng, 30_000)} nameless",
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    report_df = contamination.measure_contamination(
        unruly(documents(spark, texts + EDGE_CASE_TEXTS)), benchmark_df
    )
    assert [tuple(row)[1:] for row in by_id(report_df)] == [
        (22, 22, [3, 9, 10], True),
        (260, 13, [9, 10], True),
        (261, 13, [9, 10], False),
        (12, 0, [], False),
        (30_001, 1, [], False),
        *((len(words_of(text)), 0, [], False) for text in EDGE_CASE_TEXTS),
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    benchmark_df = documents(spark, []).toDF("item_id", "text")
    assert by_id(
        contamination.measure_contamination(documents(spark, ["a b"]), benchmark_df)
    ) == [(0, 2, 0, [], False)]
