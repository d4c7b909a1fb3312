"""An exact Jaccard self-join on word n-grams, as a blocked product of the incidence matrix with its transpose.

Words are parted by ASCII white space, with A-Z lowered. A text of fewer than ``n`` words is one n-gram; a text without
words, or a null one, has none and is linked with nothing. Two documents are *linked* if their sets share at least
``percent`` % of their union.

Only those blocks of the product are computed that can hold a link. Two linked rows must share one of their rarest
columns. Each such column names its smallest row as its *leader*, and a block is all the rows that follow one leader.
Blocks are multiplied in tiles of a bounded size, so no task sees a whole group of near copies.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldframe.llm import arrays
from coldframe.llm.arrays import Batches
from coldframe.llm.corpus import stored, materialize_result, select_texts
from coldframe.llm.incidence import build_incidence_rows
from coldframe.operators.graph import connected_components
from coldframe.operators.joins import lookup_join

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 75
TILE_ROWS = 256

_TILE_ENTRIES = 1 << 19
_PANEL_COLUMNS = 2048


class _Blocks(NamedTuple):
    sets: DataFrame  # doc_id, size, representative
    rows: DataFrame  # doc_id, size, columns
    members: DataFrame  # leader, doc_id, and the number of tiles in the leader's block
    percent: int


def find_similar_pairs(
    documents: DataFrame,
    n: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """``(left_id, right_id, overlap, union)`` for every link between different sets, the smaller id on the left.

    Of documents with equal sets, the first stands for all, and the others are paired with it alone. A group of near
    copies has quadratically many links; `duplicate_groups` avoids computing them.
    """

    def steps() -> DataFrame:
        blocks = _build_blocks(documents, n, percent, tile_rows)
        split = blocks.members.filter("tiles > 1")
        tiles = _diagonal_tiles(blocks.members).union(_cross_join_tiles(split, split))
        links = _multiply_tiles(
            blocks,
            tiles,
            _all_edges,
            "left_id long, right_id long, overlap long, union long",
        ).distinct()
        copies = blocks.sets.filter("doc_id > representative")
        return links.union(copies.select("representative", "doc_id", "size", "size"))

    return materialize_result(documents.sparkSession, steps)


def find_duplicate_groups(
    documents: DataFrame,
    n: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest id that links lead to, its own included.

    The tiles on a block's diagonal come first, each with the leader in it. They tie most of a group together, and only
    the rows that they leave outside the block's largest component are multiplied with the rest of the block.
    """

    def steps() -> DataFrame:
        blocks = _build_blocks(documents, n, percent, tile_rows)
        stars = partial(
            _multiply_tiles,
            blocks,
            reduce=_spanning_star_edges,
            schema="node long, root long",
        )
        components = connected_components(stars(_diagonal_tiles(blocks.members)))
        split = blocks.members.filter("tiles > 1")
        if (
            not split.isEmpty()
            and not (
                strays := stored(_members_outside_largest_component(split, components))
            ).isEmpty()
        ):
            components = connected_components(
                components.union(stars(_cross_join_tiles(strays, split)))
            )
        named = lookup_join(
            blocks.sets,
            components.toDF("representative", "root"),
            "representative",
            "left",
            ["doc_id"],
        )
        return named.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, representative) AS component_id",
        )

    return materialize_result(documents.sparkSession, steps)


def _meets_jaccard_threshold(overlap, one_size, other_size, percent: int):
    """The Jaccard threshold in whole numbers, for columns and arrays alike."""
    return (100 + percent) * overlap >= percent * (one_size + other_size)


def _build_blocks(
    documents: DataFrame, n: int, percent: int, tile_rows: int
) -> _Blocks:
    if n < 1 or not 0 < percent <= 100:
        raise ValueError("n must be positive, and percent from 1 to 100")
    sets, rows = build_incidence_rows(select_texts(documents), n)
    shared = F.size("columns").cast("long")
    # A row that has met nothing in this many columns has too few left for any link.
    prefix = shared - F.expr(f"({percent} * size + 99) div 100") + 1
    rows = stored(rows.filter((prefix > 0) & (shared > 0)))

    rarest = F.posexplode(F.slice("columns", 1, prefix.cast("int"))).alias(
        "place", "column"
    )
    entries = rows.select("doc_id", "size", shared.alias("shared"), rarest)
    leaders = entries.groupBy("column").agg(
        F.min(F.struct("size", "doc_id")).alias("first"), F.count("*").alias("rows")
    )
    leaders = leaders.filter("rows > 1").selectExpr(
        "column", "first.doc_id AS leader", "first.size AS leader_size"
    )
    # If the columns from here on don't suffice for the column's smallest row, they suffice for none of its rows.
    in_reach = _meets_jaccard_threshold(
        F.col("shared") - F.col("place"), F.col("size"), F.col("leader_size"), percent
    )
    followers = (
        lookup_join(entries, leaders, "column", spread=["doc_id"])
        .filter("doc_id != leader")
        .filter(in_reach)
    )
    followers = stored(followers.select("leader", "doc_id", "shared").distinct())

    tiles = F.ceil(
        F.greatest(F.count("*") / tile_rows, F.sum("shared") / _TILE_ENTRIES)
    )
    split = stored(
        followers.groupBy("leader").agg(tiles.alias("tiles")).filter("tiles > 1")
    )
    members = lookup_join(followers, split, "leader", "left", ["doc_id"]).fillna(
        {"tiles": 1}
    )
    return _Blocks(sets, rows, members.select("leader", "doc_id", "tiles"), percent)


def _members_outside_largest_component(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """The members outside their block's largest component, and the number of tiles that they fill."""
    named = members.join(components.toDF("doc_id", "root"), "doc_id", "left")
    named = stored(named.withColumn("root", F.coalesce("root", "doc_id")))
    stray_share = 1 - F.max("count") / F.sum("count")
    sizes = named.groupBy("leader", "tiles", "root").count()
    largest = sizes.groupBy("leader").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        F.ceil(F.max("tiles") * stray_share).alias("tiles"),
    )
    compared = lookup_join(
        named.drop("tiles"), stored(largest), "leader", spread=["doc_id"]
    )
    return compared.filter("root != largest").select("leader", "doc_id", "tiles")


def _assign_tiles(
    members: DataFrame, *coordinates: Column | str, on_left: bool, on_right: bool
) -> DataFrame:
    sides = [F.lit(on_left).alias("on_left"), F.lit(on_right).alias("on_right")]
    return members.select(
        F.xxhash64("leader", *coordinates).alias("tile"), "doc_id", *sides
    )


def _doc_tile_index() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col("tiles"))


def _diagonal_tiles(members: DataFrame) -> DataFrame:
    dealt = members.select(
        "leader",
        _doc_tile_index().alias("own"),
        F.explode(F.array("doc_id", "leader")).alias("doc_id"),
    )
    return _assign_tiles(dealt, "own", on_left=True, on_right=True).distinct()


def _cross_join_tiles(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Set each tile of ``probes`` against each tile of the members of the same block."""

    def repeated(side: DataFrame, other_side: DataFrame) -> DataFrame:
        others = other_side.groupBy("leader").agg(F.max("tiles").alias("others"))
        facing = lookup_join(side, stored(others), "leader", spread=["doc_id"])
        return facing.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("others") - 1))
        )

    left = _assign_tiles(
        repeated(probes, members),
        _doc_tile_index(),
        "other",
        on_left=True,
        on_right=False,
    )
    return left.union(
        _assign_tiles(
            repeated(members, probes),
            "other",
            _doc_tile_index(),
            on_left=False,
            on_right=True,
        )
    )


def _multiply_tiles(
    blocks: _Blocks, tiles: DataFrame, reduce, schema: str
) -> DataFrame:
    """Compute each tile's links, and return what ``reduce`` makes of them."""
    percent = blocks.percent

    def multiply_tiles(batches: Batches) -> Batches:
        for batch, groups in arrays.rebatch_by_group(batches, "tile"):
            found = [
                reduce(*_compute_tile_edges(batch[start:end], percent))
                for start, end in zip(groups, groups[1:])
            ]
            yield pa.record_batch(
                {
                    name: np.concatenate([tile[name] for tile in found])
                    for name in found[0]
                }
            )

    filled = lookup_join(tiles, blocks.rows, "doc_id", spread=["tile"])
    return (
        filled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(multiply_tiles, schema)
    )


def _compute_tile_edges(tile: pa.RecordBatch, percent: int) -> tuple[np.ndarray, ...]:
    """The ids of a tile's rows, then the two rows, the overlap and the union of each of its links."""
    doc_ids = tile["doc_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("on_left", "on_right")
    )
    overlaps = _compute_overlaps(tile["columns"], left, right)
    one, other = np.nonzero(
        _meets_jaccard_threshold(overlaps, sizes[left, None], sizes[right], percent)
    )
    overlap = overlaps[one, other]
    one = left[one]
    other = right[other]
    return doc_ids, one, other, overlap, sizes[one] + sizes[other] - overlap


def _compute_overlaps(
    rows: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """``A[left] @ A[right].T``, accumulated over dense panels of just those columns that occur twice in the tile."""
    columns = rows.flatten().to_numpy()
    order = np.argsort(columns)
    runs = arrays.run_offsets(columns[order])
    owners = arrays.parent_indices(arrays.list_offsets(rows))[order]
    counts = np.diff(runs)
    shared = np.flatnonzero(counts > 1)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), _PANEL_COLUMNS):
        chosen = shared[start : start + _PANEL_COLUMNS]
        panel = np.zeros((len(rows), len(chosen)), np.float32)
        entries = arrays.concat_ranges(runs[chosen], counts[chosen])
        panel[owners[entries], np.repeat(np.arange(len(chosen)), counts[chosen])] = 1
        overlaps += (panel[left] @ panel[right].T).astype(np.int64)
    return overlaps


def _all_edges(doc_ids, one, other, overlap, union) -> dict[str, np.ndarray]:
    once = doc_ids[one] < doc_ids[other]
    links = {
        "left_id": doc_ids[one],
        "right_id": doc_ids[other],
        "overlap": overlap,
        "union": union,
    }
    return {name: values[once] for name, values in links.items()}


def _spanning_star_edges(doc_ids, one, other, *_) -> dict[str, np.ndarray]:
    """Replace the links by one edge per row at most: to the smallest id that it reaches within the tile."""
    nodes, node_of_row = np.unique(doc_ids, return_inverse=True)
    one = node_of_row[one]
    other = node_of_row[other]
    roots = np.arange(len(nodes))
    while (apart := one != other).any():
        one, other = one[apart], other[apart]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        one, other = roots[one], roots[other]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return {"node": nodes[leaves], "root": nodes[roots[leaves]]}
