"""Sparse incidence matrix of documents by word n-grams, pruned to the columns shared between documents.

Each n-gram is identified by a 64-bit hash. Entries are packed into tiles and shuffled twice: first by column block, to
count document frequencies and drop columns that occur in only one document, then by row block to rebuild the rows.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldframe.llm import arrays
from coldframe.llm.arrays import MEGABYTE, Batches
from coldframe.llm.corpus import stored
from coldframe.llm.words import shingle_sets
from coldframe.operators.joins import lookup_join

_BLOCK_ENTRIES = 1 << 20
_HOT_SAMPLE = 0.01
_HOT_SIGHTINGS = 10
_MOST_HOT_COLUMNS = 1 << 18


def build_incidence_rows(corpus: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Return ``(doc_id, size, representative)`` for all documents and ``(doc_id, size, columns)`` for representatives.

    Documents with identical, non-empty n-gram sets are represented by the one with the smallest ``doc_id``. ``columns``
    holds the ids of the n-grams that also occur in another document, in a global order with the rarest first.
    """
    hot = corpus.sparkSession.sparkContext.broadcast(_find_hot_columns(corpus, n))
    summary_schema = "doc_id long, size long, digest binary, hot_columns array<long>"
    summaries = stored(
        corpus.mapInArrow(partial(_summarize_sets, n=n, hot=hot), summary_schema)
    )
    representatives = (
        summaries.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    summaries = lookup_join(
        summaries, representatives, "digest", "left", spread=["doc_id"]
    )
    summaries = stored(
        summaries.select(
            "doc_id",
            "size",
            "hot_columns",
            F.coalesce("first", "doc_id").alias("representative"),
        )
    )

    num_entries = (
        summaries.agg(F.sum(F.col("size") - F.size("hot_columns"))).first()[0] or 0
    )
    num_blocks = max(
        corpus.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_entries / _BLOCK_ENTRIES),
    )
    incidence_rows = summaries.filter("doc_id = representative").join(
        _find_shared_columns(corpus, n, hot, num_blocks), "doc_id", "left"
    )
    columns = F.concat(F.coalesce("columns", F.array()), "hot_columns")
    return summaries.drop("hot_columns"), incidence_rows.select(
        "doc_id", "size", columns.alias("columns")
    )


def _find_hot_columns(corpus: DataFrame, n: int) -> np.ndarray:
    """Find the n-grams frequent enough to skew a block. They bypass the block shuffles and come last in every row.

    They are detected from a sample, which affects only load balancing, never the result.
    """

    def extract_shingles(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_bytes(batches, MEGABYTE):
            yield pa.record_batch({"shingle": shingle_sets(batch["text"], n)[0]})

    sample_counts = (
        corpus.sample(_HOT_SAMPLE, seed=0)
        .mapInArrow(extract_shingles, "shingle long")
        .groupBy("shingle")
        .count()
    )
    hot = (
        sample_counts.filter(F.col("count") >= _HOT_SIGHTINGS)
        .orderBy(F.desc("count"))
        .limit(_MOST_HOT_COLUMNS)
    )
    return np.sort(hot.toArrow()["shingle"].to_numpy())


def _summarize_sets(batches: Batches, n: int, hot: Broadcast) -> Batches:
    """Yield each shingle set's size, digest and hot columns. Only hot columns have negative ids."""
    for batch in arrays.rebatch_by_bytes(batches, MEGABYTE):
        shingles, offsets = shingle_sets(batch["text"], n)
        hot_indices = arrays.find(hot.value, shingles)
        match_positions = np.flatnonzero(hot_indices >= 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(doc_shingles)
                    for doc_shingles in np.split(shingles, offsets[1:-1])
                ],
                "hot_columns": arrays.to_list_array(
                    -1 - hot_indices[match_positions],
                    np.searchsorted(match_positions, offsets),
                ),
            }
        )


def _find_shared_columns(
    corpus: DataFrame, n: int, hot: Broadcast, num_blocks: int
) -> DataFrame:
    """Return ``(doc_id, columns)`` for documents that share at least one non-hot column with another document."""

    def to_column_blocks(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_bytes(batches, 4 * MEGABYTE):
            shingles, offsets = shingle_sets(batch["text"], n)
            non_hot = arrays.find(hot.value, shingles) < 0
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))[non_hot]
            shingles = shingles[non_hot]
            yield _pack(shingles % num_blocks, doc_ids=doc_ids, shingles=shingles)

    def to_row_blocks(tiles: pa.Table) -> pa.Table:
        doc_ids, shingles = _unpack(tiles, "doc_ids", "shingles")
        order = np.argsort(shingles)
        run_offsets = arrays.run_offsets(shingles[order])
        shared_runs = np.flatnonzero(np.diff(run_offsets) > 1)
        counts = np.diff(run_offsets)[shared_runs]
        doc_ids = doc_ids[order[arrays.concat_ranges(run_offsets[shared_runs], counts)]]
        columns = np.repeat(
            np.arange(len(shared_runs)) * num_blocks + tiles["block"][0].as_py(), counts
        )
        row_blocks = arrays.mix64(doc_ids.view(np.uint64)) % num_blocks
        return pa.table(
            _pack(
                row_blocks,
                doc_ids=doc_ids,
                columns=columns,
                counts=np.repeat(counts, counts),
            )
        )

    def to_rows(tiles: pa.Table) -> pa.Table:
        doc_ids, columns, counts = _unpack(tiles, "doc_ids", "columns", "counts")
        order = np.lexsort((columns, counts, doc_ids))
        row_offsets = arrays.run_offsets(doc_ids[order])
        return pa.table(
            {
                "doc_id": doc_ids[order[row_offsets[:-1]]],
                "columns": arrays.to_list_array(columns[order], row_offsets),
            }
        )

    column_tiles = corpus.mapInArrow(
        to_column_blocks, "block int, doc_ids binary, shingles binary"
    ).groupBy("block")
    row_tiles = column_tiles.applyInArrow(
        to_row_blocks, "block int, doc_ids binary, columns binary, counts binary"
    )
    return row_tiles.groupBy("block").applyInArrow(
        to_rows, "doc_id long, columns array<long>"
    )


def _pack(block_ids: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row per block, serializing each field's 64-bit values into a single binary value."""
    order = arrays.stable_argsort(block_ids)
    tile_offsets = arrays.run_offsets(block_ids[order])
    packed = {
        name: arrays.to_string_array(values[order], 8 * tile_offsets, pa.binary())
        for name, values in fields.items()
    }
    return pa.record_batch(
        {"block": block_ids[order[tile_offsets[:-1]]].astype(np.int32), **packed}
    )


def _unpack(tiles: pa.Table, *fields: str) -> list[np.ndarray]:
    return [
        np.frombuffer(b"".join(tiles[name].to_pylist()), np.int64) for name in fields
    ]
