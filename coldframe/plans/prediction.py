"""Inference jobs. Those that need a saved model fail before writing anything if none exists."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldframe.domain import (
    CONFIDENCE_THRESHOLD,
    CHANNEL_TO_FEATURE,
    SOIL_FEATURE,
    SOIL_THRESHOLD,
    TrailingWindow,
)
from coldframe.functions.rules import confidence, missing_features, needs_water
from coldframe.ml import forecast
from coldframe.ml.dataset import conform_features, training_rows
from coldframe.ml.fitting import fit_forest, repartition_for_training
from coldframe.ml.model import Model, load_latest_model, save_model
from coldframe.ml.per_greenhouse import score_per_greenhouse
from coldframe.ml.scoring import (
    build_prediction_log_entries,
    build_prediction_records,
    score_with_rule,
)
from coldframe.operators.align import (
    bucket_history,
    get_last_complete_row,
    get_latest_row,
)
from coldframe.operators.payloads import (
    parse_csv_payloads,
    parse_json_payloads,
    filter_requests_by_format,
)
from coldframe.plans import views
from coldframe.plans.training import GREENHOUSE_FORESTS
from coldframe.plans.writes import insert_unordered, unseen
from coldframe.session import run_concurrently
from coldframe.sources.catalog import PREDICTIONS, READINGS, SENSORS, TableSpec, fields
from coldframe.sources.files import Location
from coldframe.sources.scratch import materialize
from coldframe.sources.store import Store

LATEST_PREDICTIONS = TableSpec("latest_predictions", format="json")
UNSCORED_GREENHOUSES = TableSpec("unscored_greenhouses")
MANUAL_PREDICTIONS = TableSpec("manual_predictions", format="json")
CURRENT_PREDICTIONS = TableSpec("current_predictions")
GREENHOUSE_PREDICTIONS = TableSpec("greenhouse_forest_predictions")
SCORED_PAYLOADS = TableSpec(
    "scored_payloads",
    fields(
        pedido_id="bigint",
        received_at="timestamp",
        pos="int",
        **dict.fromkeys(CHANNEL_TO_FEATURE.values(), "double"),
        n_missing="int",
        classe="int",
        probabilidade_irrigar="double",
    ),
    day_of="received_at",
)
REJECTED_PAYLOADS = TableSpec(
    "unusable_payloads",
    fields(pedido_id="bigint", received_at="timestamp", body="string"),
    day_of="received_at",
)


def _score_with_imputation(df: DataFrame, model: Model) -> DataFrame:
    """Add ``classe`` and ``probabilidade_irrigar``, imputing missing features with their training medians."""
    return model.score(df).selectExpr(
        *df.columns, "pred AS classe", "proba_irrigar AS probabilidade_irrigar"
    )


def predict_last_complete(
    store: Store, model_dir: Location, window: TrailingWindow
) -> DataFrame:
    """Score each greenhouse's last complete row in the window.

    Overwrites the JSON prediction records and the table of greenhouses that have sensors but no complete row.
    """
    model = load_latest_model(model_dir)
    scored = materialize(
        score_with_rule(
            conform_features(get_last_complete_row(views.aligned(store, window))), model
        )
    )
    scored = scored.withColumn("source", F.lit("db_last_valid_row"))
    unscored = (
        store.read(SENSORS)
        .select("estufa_id")
        .distinct()
        .join(scored, "estufa_id", "left_anti")
    )
    store.replace_all(
        {
            LATEST_PREDICTIONS: build_prediction_records(
                scored, ["estufa_id"], "bucket_ts"
            ),
            UNSCORED_GREENHOUSES: unscored,
        }
    )
    return scored


def predict_per_greenhouse(
    store: Store, window: TrailingWindow, threshold: float = SOIL_THRESHOLD
) -> DataFrame:
    """Score each greenhouse's last complete row in the window and record the method in ``answered_by``.

    The method is 'own_forest', falling back to the soil moisture 'rule' for a greenhouse that has no model because its
    training data had only one class.
    """
    latest = conform_features(get_last_complete_row(views.aligned(store, window)))
    output_cols = {
        "answered_by": F.when(F.isnull("proba_irrigar"), "rule").otherwise(
            "own_forest"
        ),
        "pred": F.coalesce("pred", needs_water(SOIL_FEATURE, threshold)),
    }
    return store.table(GREENHOUSE_PREDICTIONS).replace(
        score_per_greenhouse(latest, store.read(GREENHOUSE_FORESTS)).withColumns(
            output_cols
        )
    )


def predict_manual_features(
    store: Store, model_dir: Location, files: DataFrame
) -> DataFrame:
    """Score the complete rows of CSV files and overwrite the JSON prediction records.

    ``files`` has ``body``, ``received_at`` and any columns that identify a file. Returns all rows, each with a list of
    its missing features.
    """
    model = load_latest_model(model_dir)
    scored = materialize(score_with_rule(parse_csv_payloads(files), model)).withColumn(
        "source", F.lit("manual")
    )
    file_key = [name for name in files.columns if name not in ("body", "received_at")]
    store.table(MANUAL_PREDICTIONS).replace(
        build_prediction_records(scored, [*file_key, "pos"], "received_at")
    )
    return scored


def predict_now(store: Store, model_dir: Location) -> DataFrame:
    """Score each greenhouse on its latest value per channel, regardless of age, and overwrite the current scores."""
    model = load_latest_model(model_dir)
    snapshot = views.latest_snapshot(store).withColumnsRenamed(CHANNEL_TO_FEATURE)
    return store.table(CURRENT_PREDICTIONS).replace(
        _score_with_imputation(snapshot, model)
    )


def score_payloads(store: Store, model_dir: Location, requests: DataFrame) -> DataFrame:
    """Append the scored samples of unprocessed JSON requests, quarantine invalid requests and return the new scores."""
    model = load_latest_model(model_dir)
    scores = store.table(SCORED_PAYLOADS)
    quarantine = store.table(REJECTED_PAYLOADS)
    new_requests = filter_requests_by_format(
        unseen(unseen(requests, scores, ["pedido_id"]), quarantine, ["pedido_id"]),
        "json",
    )
    parsed = materialize(parse_json_payloads(new_requests, model.metadata.features))
    samples = parsed.filter("pos IS NOT NULL").withColumn(
        "n_missing", F.size(missing_features(model.metadata.features))
    )
    scored, _ = run_concurrently(
        store.spark,
        lambda: scores.append(_score_with_imputation(samples, model)),
        lambda: quarantine.append(
            new_requests.join(parsed.filter("pos IS NULL"), "pedido_id", "left_semi")
        ),
    )
    return scored


def _log_new_predictions(store: Store, entries: DataFrame, model: Model) -> DataFrame:
    """Insert entries missing from the prediction log and return all logged entries for this model version."""
    table = store.table(PREDICTIONS)
    version_filter = F.col("modelo_versao") == model.metadata.version
    dedup_key = ["timestamp_predicao", "estufa_id", "horizonte_horas"]
    if table.exists():
        entries = entries.join(
            table.read().filter(version_filter), dedup_key, "left_anti"
        )
    insert_unordered(materialize(entries), table, dedup_key)
    return table.read().filter(version_filter)


def score_history(
    store: Store, model_dir: Location, min_confidence: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Backfill the prediction log for every complete aligned row in the history, once per model version."""
    model = load_latest_model(model_dir)
    entries = build_prediction_log_entries(
        model.score_in_bulk(training_rows(views.aligned(store))),
        model,
        horizon=F.lit(0),
    )
    return _log_new_predictions(store, entries, model).select(
        "estufa_id",
        F.col("timestamp_predicao").alias("bucket_ts"),
        SOIL_FEATURE,
        "regra",
        F.col("valor_predito").try_cast("int").alias("pred"),
        "proba_irrigar",
        (confidence("proba_irrigar") >= min_confidence).alias("confident"),
    )


def forecast_irrigation_need(
    store: Store,
    model_dir: Location,
    as_of: datetime,
    horizons: Sequence[int] = forecast.HORIZON_HOURS,
    threshold: float = SOIL_THRESHOLD,
) -> DataFrame:
    """Train and save a model that predicts dry soil at each horizon (in hours), using the history up to ``as_of``, and
    log one forecast per horizon from each greenhouse's latest row with a soil moisture value.

    See ``forecast.answers`` for how the prediction method is chosen. A greenhouse whose latest row is older than the
    horizon is returned as 'stale' with a null prediction and is not logged.
    """
    readings = views.prepare_readings_for_alignment(
        store, store.read(READINGS).filter(F.col("timestamp_leitura") <= as_of)
    )
    base_features = materialize(
        forecast.build_point_in_time_features(bucket_history(readings))
    )
    features = materialize(forecast.with_cycle_stats(base_features, threshold))
    train, test = forecast.split_by_time(
        materialize(forecast.build_labelled_examples(features, horizons, threshold))
    )
    model = fit_forest(
        repartition_for_training(train),
        forecast.FORECAST_FOREST,
        threshold,
        forecast.usable_features(train),
    )

    metrics = forecast.evaluate_forecast_skill(model.score(test), threshold)
    scored = model.score(
        forecast.build_forecast_inputs(get_latest_row(features), horizons)
    )
    forecasts = materialize(forecast.answers(scored, metrics, as_of, threshold))
    entries = build_prediction_log_entries(
        forecasts.filter("pred IS NOT NULL"),
        model,
        F.col("horizonte_horas"),
        F.col("accuracy"),
    )
    run_concurrently(
        store.spark,
        lambda: save_model(model, model_dir),
        lambda: _log_new_predictions(store, entries, model),
    )
    input_cols = [
        "estufa_id",
        "horizonte_horas",
        "bucket_ts",
        "due_ts",
        SOIL_FEATURE,
        "soil_trend",
        "rhythm_margin",
    ]
    output_cols = ["answered_by", "pred", "proba_irrigar", "accuracy"]
    return forecasts.select(
        *input_cols, *output_cols, *metrics.drop("horizonte_horas").columns
    )
