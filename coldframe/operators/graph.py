"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldframe.operators.joins import lookup_join
from coldframe.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    The first two columns of ``edges`` are the endpoints, in any order. Self-loops and edges with a null endpoint are
    ignored. Large-star and small-star steps alternate until only stars are left (Kiveris et al., "Connected components
    in MapReduce and beyond", 2014). The edge count never grows, a chain halves in each iteration, and no node's
    adjacency list is ever collected in a single task.
    """
    src, dst = edges.columns[:2]
    ordered_endpoints = [
        F.greatest(src, dst).alias("node"),
        F.least(src, dst).alias("root"),
    ]
    directed_edges = materialize(
        edges.filter(F.col(src) != F.col(dst)).select(ordered_endpoints).distinct()
    )
    while not _has_converged(directed_edges):
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges)))
        )
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined = lookup_join(edges, min_neighbours, "root", "left", spread=["node"])
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, min_neighbours, "node", spread=["root"])
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("is_larger"), F.count("*").alias("degree")
    )
    return degrees.filter("is_larger = 1 AND degree > 1").count() == 0
