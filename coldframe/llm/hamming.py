"""Exact nearest neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2014).

Codes are split into ``m`` segments, each with its own hash table. Search step ``t`` probes table ``t mod m`` at radius
``t div m``. By the pigeonhole principle, every code within distance ``t`` has been found by then, so a query terminates
as soon as its k-th verified distance is at most ``t``.

Codes are hash-partitioned by id into shards, and queries into blocks, both of bounded size. Every row is indexed,
each block searches each shard, and the per-shard results are merged.
"""

from __future__ import annotations

import math
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldframe.llm import arrays
from coldframe.llm.corpus import deduplicate_by_key, stored

DEFAULT_NEIGHBOURS = 10
SHARD_ROWS = 1 << 20
BLOCK_ROWS = 1 << 16

_WORD_BITS = 64
_CHUNK_SIZE = 1 << 19
# Within a shard, a neighbour is packed into one integer: distance in the high bits, row index in the low bits.
_ROW_BITS = 26
_NEIGHBOUR_BITS = 42
_NO_NEIGHBOUR = (1 << _NEIGHBOUR_BITS) - 1


class _SegmentIndex(NamedTuple):
    """Hash table that buckets a shard's rows by one segment of their codes."""

    word: int
    shift: int
    bits: int
    rows: np.ndarray
    offsets: np.ndarray


def binarize_embeddings(vectors: DataFrame) -> DataFrame:
    """Return ``(vec_id, code)``, with a bit set for each positive ``embedding`` component, packed into 64-bit words.

    Null and NaN components map to 0. Rows with a null or empty embedding are dropped.
    """

    def append_sign_bit(acc: Column, component: Column) -> Column:
        return F.shiftleft(acc, 1) + F.when(
            (component > 0) & ~F.isnan(component), 1
        ).otherwise(0)

    def pack_word(start: Column) -> Column:
        return F.aggregate(
            F.reverse(F.slice("embedding", start, _WORD_BITS)),
            F.lit(0).cast("long"),
            append_sign_bit,
        )

    valid_vectors = deduplicate_by_key(
        vectors.select("vec_id", "embedding"), "vec_id", "embedding"
    ).filter(F.size("embedding") > 0)
    starts = F.sequence(F.lit(1), F.size("embedding"), F.lit(_WORD_BITS))
    return valid_vectors.select("vec_id", F.transform(starts, pack_word).alias("code"))


def find_nearest_neighbours(
    queries: DataFrame,
    codes: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, distance)`` for each query's ``k`` nearest codes by Hamming distance.

    Both inputs have the schema ``(vec_id, code)``. Ranks start at 1, and ties are broken by the smaller id. A query
    that also appears in ``codes`` matches itself. If there are fewer than ``k`` codes, all are returned. Null and empty
    codes are dropped, and shorter codes are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be positive")
    # Create enough (shard, block) pairs to use every core, even for small inputs.
    min_partitions = math.ceil(
        math.sqrt(codes.sparkSession.sparkContext.defaultParallelism)
    )
    codes, num_shards, code_words = _partition_codes(
        codes, "shard", shard_rows, min_partitions
    )
    queries, num_blocks, query_words = _partition_codes(
        queries, "block", block_rows, min_partitions
    )
    num_words = max(code_words, query_words)

    def search_cogroup(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids, query_matrix = _as_matrix(query_block, num_words)
        ids, matrix = _limit_duplicate_codes(
            *_as_matrix(shard.sort_by("vec_id"), num_words), k
        )
        top_k = _search_shard(query_matrix, matrix, k)
        neighbours = top_k[top_k < _NO_NEIGHBOUR]
        return pa.table(
            {
                "query_id": query_ids[np.nonzero(top_k < _NO_NEIGHBOUR)[0]],
                "vec_id": ids[neighbours & (1 << _ROW_BITS) - 1],
                "distance": (neighbours >> _ROW_BITS).astype(np.int32),
            }
        )

    grouped_queries = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    ).groupBy("shard", "block")
    grouped_codes = codes.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    ).groupBy("shard", "block")
    candidates = grouped_queries.cogroup(grouped_codes).applyInArrow(
        search_cogroup, "query_id long, vec_id long, distance int"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(F.col("rank") <= k)


def _partition_codes(
    codes: DataFrame, partition_col: str, rows_per_partition: int, min_partitions: int
) -> tuple[DataFrame, int, int]:
    """Return the valid codes with a partition id column, the partition count, and the maximum code length in words."""
    valid_codes = stored(
        codes.select(F.col("vec_id").cast("long"), F.col("code").cast("array<long>"))
    )
    valid_codes = deduplicate_by_key(
        valid_codes.filter(F.size("code") > 0), "vec_id", "code"
    )
    num_rows, max_words = valid_codes.agg(F.count("*"), F.max(F.size("code"))).first()
    num_partitions = max(min_partitions, math.ceil(num_rows / rows_per_partition))
    return (
        valid_codes.withColumn(
            partition_col, F.pmod(F.hash("vec_id"), F.lit(num_partitions))
        ),
        num_partitions,
        max_words or 1,
    )


def _as_matrix(table: pa.Table, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    codes = table["code"].combine_chunks()
    matrix = np.zeros((len(table), num_words), np.int64)
    matrix[np.arange(num_words) < np.diff(arrays.list_offsets(codes))[:, None]] = (
        codes.flatten().fill_null(0).to_numpy()
    )
    return table["vec_id"].to_numpy(), matrix.view(np.uint64)


def _limit_duplicate_codes(
    ids: np.ndarray, matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the first ``k`` copies of each code to limit bucket sizes; later copies can never rank in the top ``k``."""
    order = np.lexsort(matrix.T)
    keep_mask = np.ones(len(ids), bool)
    keep_mask[order[k:]] = (matrix[order[k:]] != matrix[order[:-k]]).any(axis=1)
    return ids[keep_mask], matrix[keep_mask]


def _extract_segment(
    matrix: np.ndarray, word: int, shift: int, bits: int
) -> np.ndarray:
    return (matrix[:, word] >> np.uint64(shift)).view(np.int64) & (1 << bits) - 1


def _build_segment_indexes(matrix: np.ndarray) -> list[_SegmentIndex]:
    """Build one hash table per segment. Segments are about log2(rows) bits wide, giving about one row per bucket."""
    segments_per_word = math.ceil(_WORD_BITS / max(4, len(matrix).bit_length()))
    tables = []
    for word in range(matrix.shape[1]):
        for start, end in pairwise(
            _WORD_BITS * i // segments_per_word for i in range(segments_per_word + 1)
        ):
            keys = _extract_segment(matrix, word, start, end - start)
            offsets = arrays.lengths_to_offsets(
                np.bincount(keys, minlength=1 << end - start)
            )
            tables.append(
                _SegmentIndex(
                    word, start, end - start, arrays.stable_argsort(keys), offsets
                )
            )
    return tables


def _search_shard(queries: np.ndarray, matrix: np.ndarray, k: int) -> np.ndarray:
    """Return each query's ``k`` nearest neighbours as packed integers in ascending order, padded with `_NO_NEIGHBOUR`."""
    tables = _build_segment_indexes(matrix)
    top_k = np.full((len(queries), k), _NO_NEIGHBOUR)
    active_queries = np.arange(len(queries))
    for step in count():
        if not len(active_queries) or step > _WORD_BITS * matrix.shape[1]:
            return top_k
        radius = step // len(tables)
        table = tables[step % len(tables)]
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(1 << table.bits)) == radius
        )
        for chunk in arrays.slices_by_size(
            np.full(len(active_queries), len(flip_masks)), _CHUNK_SIZE
        ):
            _probe(table, flip_masks, active_queries[chunk], queries, matrix, top_k)
        active_queries = active_queries[top_k[active_queries, -1] >> _ROW_BITS > step]


def _probe(
    table: _SegmentIndex,
    flip_masks: np.ndarray,
    active_queries: np.ndarray,
    queries: np.ndarray,
    matrix: np.ndarray,
    top_k: np.ndarray,
) -> None:
    """Verify rows whose segment differs from a query's by one of ``flip_masks``, and update ``top_k`` in place."""
    buckets = (
        _extract_segment(queries[active_queries], table.word, table.shift, table.bits)[
            :, None
        ]
        ^ flip_masks
    )
    starts = table.offsets[buckets]
    sizes = table.offsets[buckets + 1] - starts
    candidate_counts = sizes.sum(axis=1)
    for chunk in arrays.slices_by_size(candidate_counts, _CHUNK_SIZE):
        query_indices = np.repeat(active_queries[chunk], candidate_counts[chunk])
        row_indices = table.rows[
            arrays.concat_ranges(starts[chunk].ravel(), sizes[chunk].ravel())
        ]
        candidates = (
            np.bitwise_count(queries[query_indices] ^ matrix[row_indices]).sum(
                axis=1, dtype=np.int64
            )
            << _ROW_BITS
            | row_indices
        )
        is_closer = candidates < top_k[query_indices, -1]
        current_top_k = (
            active_queries[chunk, None] << _NEIGHBOUR_BITS
            | top_k[active_queries[chunk]]
        )
        merged, _ = arrays.value_counts(
            np.append(
                current_top_k,
                query_indices[is_closer] << _NEIGHBOUR_BITS | candidates[is_closer],
            )
        )
        ranks = arrays.concat_ranges(
            0, np.diff(arrays.run_offsets(merged >> _NEIGHBOUR_BITS))
        )
        in_top_k = ranks < top_k.shape[1]
        top_k[merged[in_top_k] >> _NEIGHBOUR_BITS, ranks[in_top_k]] = (
            merged[in_top_k] & _NO_NEIGHBOUR
        )
