"""Fitting fleet-wide classifiers with Spark ML."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    LinearSVC,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer, Imputer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldframe.domain import FEATURES, LABEL, SEED, SOIL_THRESHOLD
from coldframe.ml.dataset import ROW_KEY
from coldframe.ml.model import ModelMetadata, Model
from coldframe.ml.split import UnusableDatasetError, fold_number
from coldframe.ml.trees import prune_to_depth, extract_forest_nodes, forest_probability
from coldframe.session import run_concurrently

_EDGES_PER_CLASS = 16
_FEWEST_ROWS_PER_TASK = 4_000
_MOST_ROWS_PER_TASK = 250_000
_TASKS_FOR_FEW_ROWS = 8
# Limit concurrency because each forest caches a bootstrapped copy of its rows during training.
_FORESTS_AT_ONCE = 3
_SVM_ITERATIONS = 15
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True, order=True)
class ForestSize:
    """Random forest size hyperparameters. Spark supports a maximum depth of 30."""

    n_trees: int = 200
    max_depth: int = 30


CANDIDATE_SIZES = tuple(
    ForestSize(n_trees, max_depth) for n_trees in (50, 200) for max_depth in (5, 30)
)


class _ForestModel(RandomForestClassificationModel):
    """Expose ``trees`` as a plain property, which PySpark skips when it looks up a model's params.
    Otherwise it creates a Python wrapper for every tree, which takes seconds per fit.
    """

    trees = property(RandomForestClassificationModel.trees.__get__)


class _Forest(RandomForestClassifier):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


def _n_tasks(n_rows: int) -> int:
    return max(
        min(_TASKS_FOR_FEW_ROWS, n_rows // _FEWEST_ROWS_PER_TASK),
        n_rows // _MOST_ROWS_PER_TASK,
        1,
    )


def repartition_for_training(df: DataFrame) -> DataFrame:
    """Repartition materialized training rows into balanced, sorted partitions that depend only on the data.

    Bootstrap sampling depends on each row's partition and position. A deterministic layout gives the same model on
    any cluster, and a task retried after an executor failure sees the same rows in the same order.
    """
    n_rows = df.count()
    if not n_rows:
        raise UnusableDatasetError("there are no rows to train on")
    return df.repartition(_n_tasks(n_rows), *ROW_KEY).sortWithinPartitions(*df.columns)


def _step_column_names(features: Sequence[str], step: str) -> list[str]:
    return [f"_{step}_{feature}" for feature in features]


def _fit_median_imputer(train: DataFrame, features: Sequence[str]) -> Transformer:
    return Imputer(
        strategy="median",
        inputCols=list(features),
        outputCols=_step_column_names(features, "filled"),
    ).fit(train)


def _fit_class_aware_bucketizer(
    train: DataFrame, features: Sequence[str]
) -> Transformer:
    """Build a bucketizer that bins each feature at its per-class quantiles, starting at each class's minimum.

    Spark's trees split only at bin edges, which it chooses without using the label. A class boundary can then fall
    inside a bin, and the trees grow many times larger trying to separate that bin using the other features.
    """
    probabilities = [i / _EDGES_PER_CLASS for i in range(_EDGES_PER_CLASS)]
    class_quantiles = (
        train.groupBy(LABEL)
        .agg(
            *[F.percentile_approx(name, probabilities).alias(name) for name in features]
        )
        .collect()
    )
    edges = [
        sorted(
            {edge for quantiles in class_quantiles for edge in quantiles[name] or ()}
        )
        for name in features
    ]
    return Bucketizer(
        splitsArray=[
            [float("-inf"), *feature_edges, float("inf")] for feature_edges in edges
        ],
        inputCols=_step_column_names(features, "filled"),
        outputCols=_step_column_names(features, "bin"),
    )


def _build_model(
    stages: list[Transformer],
    features: Sequence[str],
    threshold: float,
    params: Mapping[str, int],
) -> Model:
    now = datetime.now(timezone.utc)
    medians = stages[0].surrogateDF.first().asDict()
    version = f"v{now:%Y%m%dT%H%M%S}.{now.microsecond // 1000:03d}"
    metadata = ModelMetadata(
        version,
        now.isoformat(),
        list(features),
        float(threshold),
        medians,
        dict(params),
    )
    return Model(PipelineModel(stages), metadata)


def _fit_forest_preprocessors(
    train: DataFrame, features: Sequence[str]
) -> list[Transformer]:
    assembler = VectorAssembler(
        inputCols=_step_column_names(features, "bin"), outputCol="_features"
    )
    return [
        _fit_median_imputer(train, features),
        _fit_class_aware_bucketizer(train, features),
        assembler,
    ]


def _grow(prepared: DataFrame, size: ForestSize) -> Transformer:
    forest = _Forest(
        featuresCol="_features",
        labelCol=LABEL,
        numTrees=size.n_trees,
        maxDepth=size.max_depth,
        maxBins=2 * _EDGES_PER_CLASS + 1,
        featureSubsetStrategy="sqrt",
        seed=SEED,
    )
    # Clear the feature metadata so that bin indices are treated as ordinal rather than categorical.
    return forest.fit(
        prepared.withMetadata("_features", {}).withMetadata(LABEL, _TWO_CLASSES)
    )


def fit_forest(
    train: DataFrame,
    size: ForestSize = ForestSize(),
    threshold: float = SOIL_THRESHOLD,
    features: Sequence[str] = FEATURES,
) -> Model:
    """Fit a random forest on rows from ``repartition_for_training``.

    At scoring time, missing features are imputed with their training medians.
    """
    stages = _fit_forest_preprocessors(train, features)
    return _build_model(
        [*stages, _grow(PipelineModel(stages).transform(train), size)],
        features,
        threshold,
        asdict(size),
    )


def fit_linear_svm(train: DataFrame, threshold: float = SOIL_THRESHOLD) -> Model:
    """Fit a linear SVM on rows from ``repartition_for_training``. The model outputs margins but no probabilities."""
    assembler = VectorAssembler(
        inputCols=_step_column_names(FEATURES, "filled"), outputCol="_features"
    )
    stages = [_fit_median_imputer(train, FEATURES), assembler]
    svm = LinearSVC(featuresCol="_features", labelCol=LABEL, maxIter=_SVM_ITERATIONS)
    svm_model = svm.fit(PipelineModel(stages).transform(train))
    return _build_model(
        [*stages, svm_model], FEATURES, threshold, {"max_iter": _SVM_ITERATIONS}
    )


def _max_concurrent_fits(dataset: DataFrame) -> int:
    """Return the number of fits to run concurrently: several if one would leave cores idle, one if it saturates them."""
    cores = dataset.sparkSession.sparkContext.defaultParallelism
    return max(
        1, min(_FORESTS_AT_ONCE, _FORESTS_AT_ONCE * cores // _n_tasks(dataset.count()))
    )


def cross_validate(
    dataset: DataFrame, sizes: Sequence[ForestSize], folds: int = 3
) -> dict[ForestSize, int]:
    """Count the correct out-of-fold predictions for each forest size on rows from ``repartition_for_training``.

    Forests that differ only in depth share their upper levels, so only the deepest is fitted and then pruned.
    """
    spark = dataset.sparkSession
    size_groups = [
        list(size_group)
        for _, size_group in groupby(
            sorted(set(sizes), reverse=True), lambda size: size.n_trees
        )
    ]

    def count_correct(
        size_group: list[ForestSize], train: DataFrame, validation: DataFrame
    ) -> dict[ForestSize, int]:
        nodes = extract_forest_nodes(spark, _grow(train, max(size_group)))
        scores = [
            forest_probability(prune_to_depth(nodes, size.max_depth), "_features")
            for size in size_group
        ]
        correct_counts = [
            F.count_if((score > 0.5).cast("int") == F.col(LABEL)) for score in scores
        ]
        return dict(zip(size_group, validation.agg(*correct_counts).first()))

    def build_trials(fold: int) -> list[Callable[[], dict[ForestSize, int]]]:
        is_validation = fold_number(folds) == fold
        prepared = PipelineModel(
            _fit_forest_preprocessors(dataset.filter(~is_validation), FEATURES)
        ).transform(dataset)
        return [
            partial(
                count_correct,
                size_group,
                prepared.filter(~is_validation),
                prepared.filter(is_validation),
            )
            for size_group in size_groups
        ]

    trials_by_fold = run_concurrently(
        spark, *[partial(build_trials, fold) for fold in range(folds)]
    )
    results = run_concurrently(
        spark, *chain(*trials_by_fold), at_once=_max_concurrent_fits(dataset)
    )
    return {size: sum(counts.get(size, 0) for counts in results) for size in sizes}


def feature_importance(spark: SparkSession, model: Model) -> DataFrame:
    """Rank a forest's features by normalized mean decrease in Gini impurity. Ties keep the model's feature order."""
    importances = zip(
        model.metadata.features, model.classifier.featureImportances.toArray().tolist()
    )
    ranked = [
        (*pair, rank)
        for rank, pair in enumerate(
            sorted(importances, key=lambda pair: -pair[1]), start=1
        )
    ]
    return spark.createDataFrame(
        ranked, "feature string, importance double, importance_rank int"
    )
