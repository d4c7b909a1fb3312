"""Train and apply a small random forest per greenhouse.

Spark ML would launch dozens of jobs for each greenhouse. Instead, Spark handles grouping, the train/test split and
scoring, while each greenhouse's trees are fitted with NumPy inside a task, on a bounded number of rows.

A forest is an array of trees and a tree is an array of nodes, root first, so a table can store one forest per row.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldframe.domain import FEATURES, LABEL, SEED
from coldframe.ml.split import TEST_FRACTION, random_split_key
from coldframe.session import get_shuffle_partitions

N_TREES = 25
MAX_DEPTH = 12
MAX_ROWS = 20_000

_FEATURES_PER_SPLIT = 3
_FOREST_SCHEMA = (
    "array<array<struct<feature:int,threshold:double,low:int,high:int,proba:double>>>"
)

# Pickle this module's functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[int, float] | None:
    """Return the feature and threshold that minimize Gini impurity over a random subset of non-constant features."""
    candidates = rng.permutation(np.flatnonzero(np.ptp(values, axis=0)))[
        :_FEATURES_PER_SPLIT
    ]
    if not candidates.size:
        return None
    order = np.argsort(values[:, candidates], axis=0)
    sorted_values = np.take_along_axis(values[:, candidates], order, axis=0)
    n_left = np.arange(1, len(labels))[:, None]
    positives_left = np.cumsum(labels[order], axis=0)[:-1]
    purity = positives_left**2 / n_left + (labels.sum() - positives_left) ** 2 / (
        len(labels) - n_left
    )
    purity[sorted_values[:-1] == sorted_values[1:]] = -1
    row, column = np.unravel_index(purity.argmax(), purity.shape)
    return int(candidates[column]), float(sorted_values[row : row + 2, column].mean())


def _fit_tree(
    values: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> list[dict]:
    """Fit a tree breadth-first on a bootstrap sample. Both child indices of a leaf point to the leaf itself."""
    queue = [(rng.integers(len(labels), size=len(labels)), 0)]
    nodes = []
    for node_id, (rows, depth) in enumerate(queue):
        node = {
            "feature": 0,
            "threshold": 0.0,
            "low": node_id,
            "high": node_id,
            "proba": float(labels[rows].mean()),
        }
        if (
            0 < node["proba"] < 1
            and depth < MAX_DEPTH
            and (split := _find_best_split(values[rows], labels[rows], rng))
        ):
            feature, threshold = split
            node.update(
                feature=feature,
                threshold=threshold,
                low=len(queue),
                high=len(queue) + 1,
            )
            left_mask = values[rows, feature] <= threshold
            queue += [(rows[left_mask], depth + 1), (rows[~left_mask], depth + 1)]
        nodes.append(node)
    return nodes


def _fit_forest(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("row_no")
    values = rows[list(FEATURES)].to_numpy()
    labels = rows[LABEL].to_numpy()
    rng = np.random.default_rng(SEED)
    forest = [_fit_tree(values, labels, rng) for _ in range(N_TREES)]
    return pd.DataFrame(
        {"estufa_id": rows["estufa_id"].iloc[:1].to_numpy(), "forest": [forest]}
    )


def split_per_greenhouse(
    dataset: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add ``row_no`` and ``split``: 'test' for ``ceil(share * n)`` random rows of a greenhouse, 'train' for the others,
    and null throughout a greenhouse that has only one class.

    Rows are shuffled within their class and held out at even steps along that order, which gives each class its share
    to within one row. The first row is always held out, so the commoner class goes first.
    """
    greenhouse_window = Window.partitionBy("estufa_id")
    df = dataset.withColumn("_dry_share", F.avg(LABEL).over(greenhouse_window))
    sampling_window = greenhouse_window.orderBy(
        F.abs(F.col(LABEL) - F.col("_dry_share")),
        LABEL,
        random_split_key(),
        "bucket_ts",
    )
    df = df.withColumn("row_no", F.row_number().over(sampling_window))
    is_test = F.ceil(F.col("row_no") * test_fraction) > F.ceil(
        (F.col("row_no") - 1) * test_fraction
    )
    split = (
        F.when(F.col("_dry_share").isin(0, 1), None)
        .when(is_test, "test")
        .otherwise("train")
    )
    return df.withColumn("split", split).drop("_dry_share")


def fit_per_greenhouse(split_df: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """Fit a forest for each greenhouse with training rows and return (estufa_id, forest).

    ``split_df`` is the output of ``split_per_greenhouse``. A greenhouse with more than ``max_rows`` training rows is
    downsampled to that limit at regular intervals along their random order.
    """
    train_df = split_df.where("split = 'train'").select(
        "estufa_id", "row_no", LABEL, *FEATURES
    )
    partitioned = train_df.repartition(
        get_shuffle_partitions(split_df.sparkSession), "estufa_id"
    )
    greenhouse_window = Window.partitionBy("estufa_id")
    row_number = F.row_number().over(greenhouse_window.orderBy("row_no")).cast("long")
    sampled = partitioned.withColumn(
        "_drawn",
        row_number * max_rows % F.count("*").over(greenhouse_window) < max_rows,
    ).where("_drawn")
    return sampled.groupBy("estufa_id").applyInPandas(
        _fit_forest, f"estufa_id bigint, forest {_FOREST_SCHEMA}"
    )


def _forest_probability(values: Column) -> Column:
    """Return the class 1 probability for the feature values, averaged over the trees in the ``forest`` column."""

    def tree_probability(tree: Column) -> Column:
        def descend(node_id: Column, _: Column) -> Column:
            node = tree[node_id]
            return F.when(
                values[node["feature"]] <= node["threshold"], node["low"]
            ).otherwise(node["high"])

        levels = F.array_repeat(
            F.lit(0), F.least((F.size(tree) / 2).cast("int"), F.lit(MAX_DEPTH))
        )
        return tree[F.aggregate(levels, F.lit(0), descend)]["proba"]

    return F.aggregate(
        "forest", F.lit(0.0), lambda acc, tree: acc + tree_probability(tree)
    ) / F.size("forest")


def score_per_greenhouse(rows: DataFrame, forests: DataFrame) -> DataFrame:
    """Add ``proba_irrigar`` and ``pred`` to complete rows using their greenhouse's forest, or null if it has none."""
    joined = rows.withColumn("_values", F.array(*FEATURES)).join(
        forests, "estufa_id", "left"
    )
    scored = joined.select(
        *rows.columns, _forest_probability(F.col("_values")).alias("proba_irrigar")
    )
    return scored.withColumn("pred", (F.col("proba_irrigar") > 0.5).cast("int"))


def evaluate_per_greenhouse(split_df: DataFrame, forests: DataFrame) -> DataFrame:
    """Return each greenhouse's training status and its counts of total, positive, test and correct test rows."""
    counts = split_df.groupBy("estufa_id").agg(
        F.count("*").alias("n_rows"), F.sum(LABEL).alias("n_irrigate")
    )
    metrics = score_per_greenhouse(split_df.where("split = 'test'"), forests).groupBy(
        "estufa_id"
    )
    metrics = metrics.agg(
        F.count("*").alias("n_test"),
        F.count_if(F.col("pred") == F.col(LABEL)).alias("n_correct"),
    )
    status = "if(n_test IS NULL, 'single_class', 'trained') AS status"
    return counts.join(metrics, "estufa_id", "left").selectExpr(
        *counts.columns, status, "n_test", "n_correct"
    )
