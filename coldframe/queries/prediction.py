"""Queries that score data with the saved random forest and forecast irrigation need."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coldframe.domain import (
    CHANNEL_TO_FEATURE,
    PREDICTION_MINUTES,
    TRAINING_MINUTES,
    MonitorSettings,
    TrailingWindow,
)
from coldframe.operators import payloads
from coldframe.plans import dashboard, prediction, training
from coldframe.queries.common import AS_OF, read_raw_input, create_scratch_store
from coldframe.queries.session_model import get_model_location
from coldframe.sources.catalog import SCORING_REQUESTS
from coldframe.sources.scratch import new_scratch_location

_FEATURES = list(CHANNEL_TO_FEATURE.values())
_ANSWER = ["pred", "proba_irrigar", "regra"]


def predict_last_complete(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return model and rule-based predictions for each greenhouse's latest complete row in the last 30 minutes."""
    window = TrailingWindow(as_of, PREDICTION_MINUTES)
    scored = prediction.predict_last_complete(
        create_scratch_store(spark, data_dir),
        get_model_location(spark, data_dir, as_of),
        window,
    )
    return scored.select("estufa_id", "bucket_ts", "source", *_FEATURES, *_ANSWER)


def predict_per_greenhouse(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train a model per greenhouse on its last 24 hours and score its latest complete row in the last 30 minutes."""
    store = create_scratch_store(spark, data_dir)
    training.train_per_greenhouse(store, TrailingWindow(as_of, TRAINING_MINUTES))
    return prediction.predict_per_greenhouse(
        store, TrailingWindow(as_of, PREDICTION_MINUTES)
    )


def predict_manual_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score complete rows from CSV requests and list the missing features for incomplete rows."""
    csv_requests = payloads.filter_requests_by_format(
        read_raw_input(spark, data_dir, SCORING_REQUESTS), "csv"
    )
    scored = prediction.predict_manual_features(
        create_scratch_store(spark, data_dir),
        get_model_location(spark, data_dir, as_of),
        csv_requests,
    )
    return scored.select("pedido_id", "pos", *_FEATURES, "missing", *_ANSWER)


def parse_feature_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid JSON requests into feature rows without scoring them."""
    requests = payloads.filter_requests_by_format(
        read_raw_input(spark, data_dir, SCORING_REQUESTS), "json"
    )
    return (
        payloads.parse_json_payloads(requests)
        .filter("pos IS NOT NULL")
        .select("pedido_id", "pos", *_FEATURES)
    )


def score_feature_payloads(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score the samples in JSON requests. Missing features are allowed."""
    requests = read_raw_input(spark, data_dir, SCORING_REQUESTS)
    scored = prediction.score_payloads(
        create_scratch_store(spark, data_dir),
        get_model_location(spark, data_dir, as_of),
        requests,
    )
    return scored.drop("received_at", "n_missing")


def predict_now(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each greenhouse on the latest value of every channel, regardless of staleness."""
    return prediction.predict_now(
        create_scratch_store(spark, data_dir),
        get_model_location(spark, data_dir, as_of),
    )


def dashboard_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh the monitoring tables and return each greenhouse's latest row with its alert and prediction."""
    model_location = get_model_location(spark, data_dir, as_of)
    return dashboard.refresh_dashboard(
        create_scratch_store(spark, data_dir), MonitorSettings(as_of), model_location
    ).drop("message")


def score_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score all complete historical rows and return the logged model predictions alongside the rule-based ones."""
    return prediction.score_history(
        create_scratch_store(spark, data_dir),
        get_model_location(spark, data_dir, as_of),
    )


def forecast_irrigation_need(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast whether each greenhouse's soil will be dry 1, 2 and 6 hours after its last known moisture value."""
    return prediction.forecast_irrigation_need(
        create_scratch_store(spark, data_dir), new_scratch_location(spark), as_of
    )
