import random

import pytest

from coldframe.llm import hamming
from coldframe.llm.corpus import stored
from tests.llm.samples import unruly


def brute_force_top_k(vectors, k):
    set_bits = {
        n: {dim for dim, x in enumerate(vector) if x and x > 0}
        for n, vector in enumerate(vectors)
        if vector
    }
    return [
        (query_id, rank, vec_id, distance)
        for query_id in set_bits
        if query_id % 5 == 0
        for rank, (distance, vec_id) in enumerate(
            sorted(
                (len(set_bits[query_id] ^ candidate_bits), n)
                for n, candidate_bits in set_bits.items()
            )[:k],
            1,
        )
    ]


@pytest.mark.parametrize(
    "dimensions, rows, k", [(64, 900, 10), (150, 200, 3), (5, 100, 7), (64, 3, 20)]
)
def test_nearest_neighbours_match_brute_force(spark, dimensions, rows, k):
    rng = random.Random(rows)
    vectors = [[rng.gauss(0, 1) for _ in range(dimensions)] for _ in range(rows)]
    vectors += [vectors[0]] * (rows // 2) + [
        [x + rng.gauss(0, 0.2) for x in vectors[1]] for _ in range(rows // 10)
    ]
    vectors += [None, [], [1.0, None, float("nan"), 0.0], [-x for x in vectors[0]]]
    rng.shuffle(vectors)
    embeddings_df = stored(
        spark.createDataFrame(
            enumerate(vectors), "vec_id long, embedding array<double>"
        )
    )
    codes_df = unruly(stored(hamming.binarize_embeddings(unruly(embeddings_df))))
    neighbours_df = hamming.find_nearest_neighbours(
        codes_df.filter("vec_id % 5 = 0"), codes_df, k, shard_rows=300, block_rows=60
    )
    assert sorted(map(tuple, neighbours_df.collect())) == brute_force_top_k(vectors, k)
