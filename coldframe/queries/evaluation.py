"""Queries that evaluate the model versions in the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldframe.domain import SOIL_CHANNEL
from coldframe.operators import evaluation
from coldframe.operators.sequences import quantile_cuts
from coldframe.plans import views
from coldframe.sources.catalog import PREDICTIONS, READINGS
from coldframe.sources.store import Store


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.label_logged_predictions(Store(spark, data_dir).read(PREDICTIONS))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's accuracy against the moisture rule, overall and for high-confidence predictions."""
    return evaluation.accuracy(_read_labelled_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model version's predictions by true and predicted class."""
    return evaluation.confusion_matrix(
        evaluation.confusion_counts(_read_labelled_predictions(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model version and class, with macro and weighted averages."""
    return evaluation.classification_report(
        evaluation.confusion_counts(_read_labelled_predictions(spark, data_dir))
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve and AUC for each model version."""
    return evaluation.roc_curve(
        evaluation.compute_threshold_counts(_read_labelled_predictions(spark, data_dir))
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve and average precision for each model version."""
    return evaluation.pr_curve(
        evaluation.compute_threshold_counts(_read_labelled_predictions(spark, data_dir))
    )


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to the soil moisture observed as of the end of its forecast horizon."""
    store = Store(spark, data_dir)
    boundaries = quantile_cuts(store.read(READINGS), "timestamp_leitura")
    return evaluation.compute_prediction_outcomes(
        store.read(PREDICTIONS),
        views.read_greenhouse_readings(store, [SOIL_CHANNEL]),
        boundaries,
    )
