"""Represent a fitted random forest as a node table for vectorized batch scoring."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from coldframe.sources.scratch import new_scratch_location, scratch_scope


def extract_forest_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> pd.DataFrame:
    """Return the forest's nodes as saved by Spark, sorted by tree and id. Roots have id 0; leaves have child ids -1."""
    with scratch_scope(spark):
        model_location = new_scratch_location(spark)
        forest.save(model_location.path)
        nodes = spark.read.parquet((model_location / "data").pattern).selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.split.featureIndex AS feature",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
            "nodeData.split.numCategories > 0 AS by_category",
            "nodeData.impurityStats AS class_counts",
        )
        return (
            nodes.toArrow().to_pandas().sort_values(["tree", "id"], ignore_index=True)
        )


def prune_to_depth(nodes: pd.DataFrame, max_depth: int) -> pd.DataFrame:
    """Prune the forest to match one trained with ``max_depth`` on the same data and seed.

    Trees are built level by level, so the shallower forest equals the top levels of the deeper one. As in any fitted
    tree, sibling leaves that predict the same class are collapsed into their parent.
    """
    root_index = np.arange(len(nodes)) - nodes["id"].to_numpy()
    left = root_index + nodes["left"].to_numpy()
    right = root_index + nodes["right"].to_numpy()
    is_leaf = nodes["left"].to_numpy() < 0
    depth = np.zeros(len(nodes), int)
    majority = np.stack(nodes["class_counts"].tolist()).argmax(axis=1)
    top_down_nodes = np.flatnonzero(~is_leaf)
    for node in top_down_nodes:
        depth[left[node]] = depth[right[node]] = depth[node] + 1
    for node in top_down_nodes[::-1]:
        can_collapse = (
            is_leaf[left[node]]
            and is_leaf[right[node]]
            and majority[left[node]] == majority[right[node]]
        )
        is_leaf[node] = can_collapse or depth[node] >= max_depth
    return nodes.assign(
        left=nodes["left"].mask(is_leaf, -1), right=nodes["right"].mask(is_leaf, -1)
    )


def forest_probability(nodes: pd.DataFrame, features_col: str) -> Column:
    """Return the class 1 probability for a column of feature vectors, exactly matching the Spark ML model.

    The forest must be a binary classifier with no categorical splits.
    """
    trees = []
    for _, tree in nodes.groupby("tree"):
        counts = np.stack(tree["class_counts"].tolist())
        splits = list(
            tree[["left", "right", "feature", "threshold"]].itertuples(
                index=False, name=None
            )
        )
        trees.append(
            (
                splits,
                counts
                / np.maximum(counts.sum(axis=1, keepdims=True), np.finfo(float).tiny),
            )
        )

    @F.arrow_udf("double")
    def predict_proba(vectors: pa.Array) -> pa.Array:
        n_rows = len(vectors)
        values = vectors.flatten().to_numpy().reshape(n_rows, -1).T.copy()
        all_rows = np.arange(n_rows)
        leaf_ids = np.empty(n_rows, np.intp)
        votes = np.zeros((n_rows, 2))
        for splits, probabilities in trees:
            stack = [(0, all_rows)]
            while stack:
                node, rows = stack.pop()
                left, right, feature, threshold = splits[node]
                if left < 0:
                    leaf_ids[rows] = node
                elif len(rows):
                    left_mask = values[feature].take(rows) <= threshold
                    stack += (left, rows.compress(left_mask)), (
                        right,
                        rows.compress(~left_mask),
                    )
            votes += probabilities.take(leaf_ids, axis=0)
        return pa.array(votes[:, 1] / votes.sum(axis=1))

    return predict_proba(vector_to_array(F.col(features_col)))
