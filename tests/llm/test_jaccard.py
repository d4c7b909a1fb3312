import random
from itertools import combinations

import pytest

from coldframe.llm import incidence, jaccard
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    apply_random_edits,
    generate_text,
    unruly,
    words_of,
)


def shingles(text, n):
    words = words_of(text, r"[^\x20\x09-\x0D]+")
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words
    )


def brute_force_similar_pairs(shingle_sets, percent):
    pairs = (
        (a, b, len(set_a & set_b), len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
    )
    return [
        (a, b, overlap, union)
        for a, b, overlap, union in pairs
        if overlap and 100 * overlap >= percent * union
    ]


def groups(shingle_sets, percent):
    roots = list(range(len(shingle_sets)))
    for a, b, _, _ in brute_force_similar_pairs(shingle_sets, percent):
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingle_set), root)
        for doc_id, (shingle_set, root) in enumerate(zip(shingle_sets, roots))
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    unique_words = [f"w{n}" for n in range(45)]
    revisions = [generate_text(rng, 100)]
    while len(revisions) < 12:
        revisions.append(apply_random_edits(rng, revisions[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "ONE",
        "two words",
        "Two\twords ",
        "two words more",
        long_text,
        apply_random_edits(rng, long_text, 300),
        *revisions,
    ]
    texts += [base] * 30 + [
        apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(50)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(4, 22))}" for _ in range(40)]
    # 30, 40 and 41 shingles: the first two meet the Jaccard threshold exactly.
    texts += [" ".join(unique_words[:size]) for size in (34, 44, 45)]
    rng.shuffle(texts)
    return texts


def test_duplicate_groups_match_brute_force(spark, texts):
    actual = by_id(jaccard.find_duplicate_groups(unruly(documents(spark, texts))))
    assert list(map(tuple, actual)) == groups([shingles(text, 5) for text in texts], 75)


def test_small_tiles_and_hot_columns_preserve_duplicate_groups(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(incidence, "_HOT_SAMPLE", 0.3)
    actual = by_id(jaccard.find_duplicate_groups(documents(spark, texts), tile_rows=4))
    assert list(map(tuple, actual)) == groups([shingles(text, 5) for text in texts], 75)


@pytest.mark.parametrize("n, percent", [(5, 75), (2, 40)])
def test_similar_pairs_match_brute_force(spark, texts, n, percent):
    shingle_sets = [shingles(text, n) for text in texts]
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    expected = [
        (a, b, *sizes)
        for a, b, *sizes in brute_force_similar_pairs(shingle_sets, percent)
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    ]
    pairs_df = jaccard.find_similar_pairs(
        documents(spark, texts), n, percent, tile_rows=8
    )
    assert sorted(map(tuple, pairs_df.collect())) == expected
