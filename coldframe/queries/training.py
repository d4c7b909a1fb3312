"""Queries that prepare training data and fit, evaluate and save models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldframe.domain import LABEL, TRAINING_MINUTES, TrailingWindow
from coldframe.ml import dataset, fitting, split
from coldframe.ml.dataset import ROW_KEY
from coldframe.ml.model import load_latest_model, save_model
from coldframe.ml.scoring import count_changed_predictions
from coldframe.operators.registry import attach_greenhouse
from coldframe.plans import training, views
from coldframe.queries.common import AS_OF, create_scratch_store
from coldframe.queries.session_model import fit_last_day, cache_model_location
from coldframe.sources.catalog import READINGS, SENSORS
from coldframe.sources.scratch import materialize, new_scratch_location
from coldframe.sources.store import Store


def _training_window(as_of: datetime) -> TrailingWindow:
    return TrailingWindow(as_of, TRAINING_MINUTES)


def training_set(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the complete aligned rows from the last 24 hours with their labels."""
    return dataset.training_rows(
        views.aligned(Store(spark, data_dir), _training_window(as_of))
    )


def stage_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the row counts at each stage of training set preparation, and the class distribution."""
    store = Store(spark, data_dir)
    window = _training_window(as_of)
    raw_readings = attach_greenhouse(store.read(READINGS, window), store.read(SENSORS))
    return dataset.stage_counts(raw_readings, views.aligned(store, window))


def feature_histograms(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute a histogram with 20 equal-width bins for each training feature."""
    return dataset.feature_histograms(materialize(training_set(spark, data_dir, as_of)))


def stratified_split(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Assign a reproducible random 25% of each class to the test set."""
    return split.stratified_split(
        materialize(training_set(spark, data_dir, as_of).select(*ROW_KEY, LABEL))
    )


def train_irrigation_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train, evaluate and save the random forest, cache it for the scoring queries, and return all scored rows."""
    model_location = new_scratch_location(spark)
    scored = training.train_irrigation_model(
        create_scratch_store(spark, data_dir), _training_window(as_of), model_location
    )
    cache_model_location(spark, data_dir, as_of, model_location)
    return scored


def write_training_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the random forest's test set evaluation report and return its summary metrics."""
    training_result = fit_last_day(spark, data_dir, as_of)
    scored = materialize(training_result.scored_rows())
    report = training.write_training_report(
        create_scratch_store(spark, data_dir), training_result.model, scored
    )
    count_columns = [
        "n_rows",
        "n_class_0",
        "n_class_1",
        "n_test",
        "tn",
        "fp",
        "fn",
        "tp",
    ]
    return report.select(
        *count_columns, "accuracy", "single_class_test", "roc_auc", "average_precision"
    )


def feature_importance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the six features by their importance in the random forest."""
    return fitting.feature_importance(spark, fit_last_day(spark, data_dir, as_of).model)


def model_roundtrip(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Save and reload the model, then return its features, settings and the number of changed predictions."""
    training_result = fit_last_day(spark, data_dir, as_of)
    model_location = new_scratch_location(spark)
    save_model(training_result.model, model_location)
    loaded_model = load_latest_model(model_location)
    return count_changed_predictions(
        training_result.dataset, training_result.model, loaded_model
    ).select(
        F.posexplode(F.lit(loaded_model.metadata.features)).alias("pos", "feature"),
        F.lit(loaded_model.metadata.umidade_solo_threshold).alias(
            "umidade_solo_threshold"
        ),
        F.lit(loaded_model.classifier.getNumTrees).alias("n_trees"),
        "rows_compared",
        "rows_changed",
    )


def margin_probability(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score the training rows with a linear SVM and convert its margins to probabilities."""
    training_rows = materialize(training_set(spark, data_dir, as_of))
    scored = fitting.fit_linear_svm(
        fitting.repartition_for_training(training_rows)
    ).score(training_rows)
    return scored.selectExpr(
        *ROW_KEY,
        LABEL,
        "margin",
        "proba_irrigar AS probabilidade_irrigar",
        "pred AS classe",
    )


def tune_forest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cross-validate four random forest sizes and return the accuracy of each, flagging the saved model."""
    return training.tune_forest(
        create_scratch_store(spark, data_dir),
        _training_window(as_of),
        new_scratch_location(spark),
    )


def train_per_greenhouse(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train one random forest per greenhouse and return the evaluation results."""
    return training.train_per_greenhouse(
        create_scratch_store(spark, data_dir), _training_window(as_of)
    )
