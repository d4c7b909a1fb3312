"""Tests for connected components and for sparse joins, which avoid shuffling most rows."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest

from coldframe.operators import joins
from coldframe.operators.graph import connected_components
from tests.compare import assert_same_rows


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = Random(1).sample(range(-20, 40), 60)
    star = [(500, leaf) for leaf in range(100, 400)]
    edges = [
        *pairwise(chain),
        *star,
        *star,
        (701, 702),
        (702, 700),
        (700, 701),
        (900, 900),
        (901, None),
    ]
    components = [chain, [*range(100, 400), 500], [700, 701, 702]]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_join_matches_regular_join_with_hash_collisions(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "_FILTER_SLOTS", 16)
    facts = spark.range(100).selectExpr("nullif(id % 50, 7) AS key", "id")
    lookup = spark.range(8).selectExpr(
        "int(nullif(id % 6, 3)) * 11 AS key", "id AS note"
    )
    assert_same_rows(
        joins.sparse_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )
