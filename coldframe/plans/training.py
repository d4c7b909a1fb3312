"""Jobs that fit, evaluate and save models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldframe.domain import LABEL, SOIL_THRESHOLD, TrailingWindow
from coldframe.ml import fitting, per_greenhouse
from coldframe.ml.dataset import (
    ROW_KEY,
    feature_histograms,
    stage_counts,
    training_rows,
)
from coldframe.ml.fitting import CANDIDATE_SIZES, ForestSize
from coldframe.ml.model import Model, save_model
from coldframe.ml.split import count_rows_per_class, stratified_split
from coldframe.operators import evaluation
from coldframe.operators.evaluation import VERSION_COLUMN
from coldframe.operators.registry import attach_greenhouse
from coldframe.plans import views
from coldframe.session import run_concurrently
from coldframe.sources.catalog import READINGS, SENSORS, TableSpec
from coldframe.sources.files import Location
from coldframe.sources.scratch import materialize
from coldframe.sources.store import Store

log = logging.getLogger(__name__)

SERIES = TableSpec("training_series")
STAGES = TableSpec("training_stages")
HISTOGRAMS = TableSpec("training_histograms")
SCORED_ROWS = TableSpec("training_rows")
IMPORTANCES = TableSpec("training_importances")
REPORT = TableSpec("training_report", format="json")
CONFUSION_MATRIX = TableSpec("training_confusion_matrix")
ROC_POINTS = TableSpec("training_roc")
PR_POINTS = TableSpec("training_precision_recall")
TUNING = TableSpec("tuning_results")
GREENHOUSE_FORESTS = TableSpec("greenhouse_forests")
GREENHOUSE_RESULTS = TableSpec("greenhouse_forest_results")

SINGLE_CLASS_NOTE = "The held-out rows have a single class, so there is no confusion matrix and there are no curves."


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model and its dataset, including the train/test ``split`` column."""

    model: Model
    dataset: DataFrame

    def scored_rows(self) -> DataFrame:
        return self.model.score_in_bulk(self.dataset).select(
            *ROW_KEY, LABEL, "split", "pred", "proba_irrigar"
        )


def fit_irrigation_model(
    aligned: DataFrame, threshold: float = SOIL_THRESHOLD
) -> TrainingResult:
    """Label and split materialized aligned rows, then fit a random forest on the training split.

    Raises ``UnusableDatasetError`` if no row is complete or all rows have the same label.
    """
    dataset = materialize(stratified_split(training_rows(aligned, threshold)))
    train = fitting.repartition_for_training(dataset.filter("split = 'train'"))
    return TrainingResult(fitting.fit_forest(train, threshold=threshold), dataset)


def _build_report_record(
    model: Model, scored: DataFrame, confusion: DataFrame, threshold_counts: DataFrame
) -> DataFrame:
    """Build the report by adding training metadata and evaluation metrics to the single ``confusion_counts`` row."""
    counts_expr = f"struct(count(*) AS n_rows, count_if({LABEL} = 0) AS n_class_0, count_if({LABEL} = 1) AS n_class_1)"
    auc_expr = (
        "struct(max(auc) AS roc_auc, max(average_precision) AS average_precision)"
    )
    class_metrics_expr = (
        "sort_array(collect_list(struct(label, precision, recall, f1, support)))"
    )
    is_single_class = F.expr("tn + fp = 0 OR fn + tp = 0")
    record = confusion.withColumns(
        {
            "trained_at": F.lit(model.metadata.trained_at).cast("timestamp"),
            "n_test": F.expr("tn + fp + fn + tp"),
            "accuracy": F.expr("(tn + tp) / (tn + fp + fn + tp)"),
            "classes": evaluation.classification_report(confusion)
            .selectExpr(class_metrics_expr)
            .scalar(),
            "single_class_test": is_single_class,
            "note": F.when(is_single_class, SINGLE_CLASS_NOTE),
            "sizes": scored.selectExpr(counts_expr).scalar(),
            "areas": threshold_counts.selectExpr(auc_expr).scalar(),
        }
    )
    return record.select("*", "sizes.*", "areas.*").drop("sizes", "areas")


def write_training_report(store: Store, model: Model, scored: DataFrame) -> DataFrame:
    """Overwrite the report and the test-set confusion matrix, ROC and PR curves from materialized ``scored_rows``.

    Returns the report: one JSON record with the training time, class counts, accuracy and per-class metrics.
    """
    test = scored.filter("split = 'test'").withColumnsRenamed(
        {LABEL: "label", "proba_irrigar": "score"}
    )
    test = test.withColumn(VERSION_COLUMN, F.lit(model.metadata.version))
    confusion, threshold_counts = run_concurrently(
        store.spark,
        lambda: materialize(evaluation.confusion_counts(test)),
        lambda: materialize(evaluation.compute_threshold_counts(test)),
    )
    results = {
        REPORT: _build_report_record(model, scored, confusion, threshold_counts),
        CONFUSION_MATRIX: evaluation.confusion_matrix(confusion),
        ROC_POINTS: evaluation.roc_curve(threshold_counts),
        PR_POINTS: evaluation.pr_curve(threshold_counts),
    }
    return store.replace_all(results)[0]


def train_irrigation_model(
    store: Store,
    window: TrailingWindow,
    model_dir: Location,
    threshold: float = SOIL_THRESHOLD,
) -> DataFrame:
    """Train one random forest for all greenhouses on a window of readings, save it and write its evaluation tables.

    Returns every row of the dataset with its split and score.
    """
    aligned = store.table(SERIES).replace(views.aligned(store, window))

    def profile_data() -> None:
        raw = attach_greenhouse(store.read(READINGS, window), store.read(SENSORS))
        histograms = feature_histograms(training_rows(aligned))
        stages, _ = store.replace_all(
            {STAGES: stage_counts(raw, aligned, threshold), HISTOGRAMS: histograms}
        )
        log.info(
            "rows per stage: %s",
            {row["stage"]: row["n_rows"] for row in stages.collect()},
        )

    result, _ = run_concurrently(
        store.spark, lambda: fit_irrigation_model(aligned, threshold), profile_data
    )

    def evaluate() -> DataFrame:
        importances = fitting.feature_importance(store.spark, result.model)
        scored, _ = store.replace_all(
            {SCORED_ROWS: result.scored_rows(), IMPORTANCES: importances}
        )
        write_training_report(store, result.model, scored)
        return scored

    scored, _ = run_concurrently(
        store.spark, evaluate, lambda: save_model(result.model, model_dir)
    )
    return scored


def tune_forest(
    store: Store,
    window: TrailingWindow,
    model_dir: Location,
    threshold: float = SOIL_THRESHOLD,
    sizes: Sequence[ForestSize] = CANDIDATE_SIZES,
) -> DataFrame:
    """Cross-validate the candidate forest sizes, refit the best on all rows and save it. Ties go to the smallest."""
    dataset = materialize(training_rows(views.aligned(store, window), threshold))
    n_rows = sum(count_rows_per_class(dataset).values())
    dataset = fitting.repartition_for_training(dataset)
    n_correct = fitting.cross_validate(dataset, sizes)
    best_size = max(sorted(sizes), key=n_correct.get)
    save_model(fitting.fit_forest(dataset, best_size, threshold), model_dir)

    rows = [
        (size.n_trees, size.max_depth, n_rows, n, n / n_rows, size == best_size)
        for size, n in n_correct.items()
    ]
    schema = "n_trees int, max_depth int, n_rows bigint, n_correct bigint, accuracy double, best boolean"
    return store.table(TUNING).replace(store.spark.createDataFrame(rows, schema))


def train_per_greenhouse(
    store: Store,
    window: TrailingWindow,
    threshold: float = SOIL_THRESHOLD,
    max_rows: int = per_greenhouse.MAX_ROWS,
) -> DataFrame:
    """Train a forest for each greenhouse with both classes, overwrite the model table and return evaluation results.

    The window can be any length: each forest is fitted in a single task on at most ``max_rows`` training rows.
    """
    dataset = materialize(
        per_greenhouse.split_per_greenhouse(
            training_rows(views.aligned(store, window), threshold)
        )
    )
    forests = store.table(GREENHOUSE_FORESTS).replace(
        per_greenhouse.fit_per_greenhouse(dataset, max_rows)
    )
    return store.table(GREENHOUSE_RESULTS).replace(
        per_greenhouse.evaluate_per_greenhouse(dataset, forests)
    )
