"""Tests for model training, persistence and scoring. Checks inputs against SQL and predictions against the labeling rule."""

from __future__ import annotations

import json
import math
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldframe.domain import (
    CHANNELS,
    CHANNEL_TO_FEATURE,
    FEATURES,
    LABEL,
    TrailingWindow,
)
from coldframe.ml import fitting, per_greenhouse
from coldframe.ml.fitting import ForestSize
from coldframe.ml.model import ModelUnavailableError, load_latest_model, save_model
from coldframe.ml.scoring import count_changed_predictions
from coldframe.ml.split import UnusableDatasetError
from coldframe.plans import prediction as prediction_jobs
from coldframe.plans import training as training_jobs
from coldframe.queries import (
    alignment_sql,
    monitoring_sql,
    prediction,
    prediction_sql,
    training,
    training_sql,
)
from coldframe.queries.common import AS_OF
from coldframe.queries.session_model import cache_model_location, get_model_location
from coldframe.sources.catalog import PREDICTIONS, SCORING_REQUESTS
from coldframe.sources.commits import Version, publish
from coldframe.sources.files import Location
from coldframe.sources.scratch import materialize
from coldframe.sources.store import Store, read_csv_files
from tests.builders import NOW, ago, make_registry, write_store
from tests.compare import assert_matches_sql, assert_same_rows, run_sql

TRAINING_WINDOW = TrailingWindow(AS_OF, 1440)


@pytest.fixture(scope="module")
def model_at(spark, fleet) -> Location:
    return get_model_location(spark, fleet, AS_OF)


@pytest.fixture(scope="module")
def training_run(spark, fleet):
    store = Store(spark, fleet).branch()
    scored = training_jobs.train_irrigation_model(
        store, TRAINING_WINDOW, store.location / "model"
    )
    cache_model_location(spark, fleet, AS_OF, store.location / "model")
    return store, load_latest_model(store.location / "model"), scored


def _assert_agrees_with_rule(
    scored: DataFrame, pred_col: str, proba_col: str, moisture_col: str = "umidade_solo"
) -> None:
    rows = scored.filter(F.isnotnull(pred_col)).collect()
    assert all(
        0 <= row[proba_col] <= 1 and row[pred_col] == (row[proba_col] > 0.5)
        for row in rows
    )
    matches = [
        row[pred_col] == (row[moisture_col] < 30)
        for row in rows
        if row[moisture_col] is not None
    ]
    assert sum(matches) >= 0.98 * len(matches) > 0


def _read_json_records(store: Store, spec) -> list[dict]:
    files = [Path(uri.removeprefix("file:")) for uri in store.read(spec).inputFiles()]
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def test_training_holds_out_a_quarter_and_scores_it_accurately(fleet, training_run):
    _, _, scored = training_run
    key = f"estufa_id, bucket_ts, {LABEL}"
    assert_matches_sql(
        scored.select(key.split(", ")),
        fleet,
        f"SELECT {key} FROM ({training_sql.TRAINING_SET})",
    )
    test_rows = scored.filter("split = 'test'").collect()
    assert len(test_rows) == math.ceil(scored.count() / 4)
    assert sum(row.pred == row[LABEL] for row in test_rows) >= 0.99 * len(test_rows)


def test_training_writes_evaluation_artifacts(spark, fleet, training_run):
    store, model, scored = training_run
    assert_matches_sql(
        store.read(training_jobs.STAGES), fleet, training_sql.STAGE_COUNTS
    )
    assert_matches_sql(
        store.read(training_jobs.HISTOGRAMS), fleet, training_sql.FEATURE_HISTOGRAMS
    )
    expected_counts = scored.filter("split = 'test'").groupBy(LABEL, "pred").count()
    assert_same_rows(
        store.read(training_jobs.CONFUSION_MATRIX)
        .filter("n > 0")
        .drop("modelo_versao"),
        expected_counts,
    )
    for spec in (
        training_jobs.SERIES,
        training_jobs.ROC_POINTS,
        training_jobs.PR_POINTS,
        training_jobs.IMPORTANCES,
    ):
        assert not store.read(spec).isEmpty()

    (report,) = _read_json_records(store, training_jobs.REPORT)
    assert report["trained_at"][:19] == model.metadata.trained_at[:19]
    assert [entry["label"] for entry in report["classes"]] == [
        "0",
        "1",
        "macro avg",
        "weighted avg",
    ]
    metadata = model.metadata
    assert (metadata.features, metadata.umidade_solo_threshold) == (list(FEATURES), 30)
    train = training.training_set(spark, fleet).join(
        scored.filter("split = 'train'"), ["estufa_id", "bucket_ts"]
    )
    medians = train.agg(*[F.median(name).alias(name) for name in FEATURES]).first()
    assert metadata.medians == pytest.approx(medians.asDict(), rel=0.02)


def test_training_report_metrics_are_consistent(spark, small_fleet):
    report = training.write_training_report(spark, small_fleet).first()
    assert report.n_class_0 + report.n_class_1 == report.n_rows
    assert (
        report.tn + report.fp + report.fn + report.tp
        == report.n_test
        == math.ceil(report.n_rows / 4)
    )
    assert (
        abs(report.fn + report.tp - report.n_test * report.n_class_1 / report.n_rows)
        <= 1
    )
    assert report.accuracy == (report.tn + report.tp) / report.n_test
    assert (
        not report.single_class_test
        and 0.99 < report.roc_auc <= 1
        and 0.99 < report.average_precision <= 1
    )


def test_single_class_holdout_reports_note_instead_of_curves(training_run):
    store, model, scored = training_run
    branch = store.branch()
    report = training_jobs.write_training_report(
        branch, model, scored.filter(f"{LABEL} = 0")
    ).first()
    assert (
        report.single_class_test
        and report.note
        and report.roc_auc is None
        and report.average_precision is None
    )
    assert (
        branch.read(training_jobs.ROC_POINTS).isEmpty()
        and branch.read(training_jobs.CONFUSION_MATRIX).isEmpty()
    )


@pytest.mark.parametrize(
    ("channels", "complaint"), [(CHANNELS[1:], "empty"), (CHANNELS, "only one class")]
)
def test_training_raises_on_unusable_dataset(spark, tmp_path, channels, complaint):
    store = Store(
        spark, write_store(tmp_path, *[(channel, NOW, 50) for channel in channels])
    )
    with pytest.raises(UnusableDatasetError, match=complaint):
        training_jobs.train_irrigation_model(
            store, TRAINING_WINDOW, store.location / "model"
        )


def test_soil_moisture_has_highest_feature_importance(spark, small_fleet):
    ranking = training.feature_importance(spark, small_fleet).collect()
    assert ranking[0].feature == "umidade_solo" and ranking[0].importance > 0.5
    assert [row.importance_rank for row in ranking] == [1, 2, 3, 4, 5, 6]
    assert sum(row.importance for row in ranking) == pytest.approx(1)


def test_model_roundtrip_preserves_predictions(spark, fleet):
    n_rows = training.training_set(spark, fleet).count()
    expected = [
        (pos, feature, 30.0, 200, n_rows, 0) for pos, feature in enumerate(FEATURES)
    ]
    assert_same_rows(training.model_roundtrip(spark, fleet), expected)


def test_scoring_resolves_features_by_name_and_imputes_missing_with_median(
    spark, fleet, model_at
):
    model = load_latest_model(model_at)
    df = training.training_set(spark, fleet)
    output_cols = ["estufa_id", "bucket_ts", "proba_irrigar"]
    imputed = df.withColumn(
        "umidade_solo", F.lit(model.metadata.medians["umidade_solo"])
    )
    assert_same_rows(
        model.score(df.select(df.columns[::-1])).select(output_cols),
        model.score(df).select(output_cols),
    )
    assert_same_rows(
        model.score(df.drop("umidade_solo")).select(output_cols),
        model.score(imputed).select(output_cols),
    )


def test_load_latest_model_skips_uncommitted_and_raises_on_missing_or_invalid(
    spark, tmp_path, model_at
):
    model = load_latest_model(model_at)
    location = Location(spark, str(tmp_path))
    with pytest.raises(ModelUnavailableError, match="no saved model"):
        load_latest_model(location)
    save_model(model, location)
    (tmp_path / "commit=0000000002-replace").mkdir()
    assert load_latest_model(location).metadata == model.metadata
    publish(
        location, "commit=0000000002-replace", Version(2, ["commit=0000000002-replace"])
    )
    with pytest.raises(ModelUnavailableError, match="lacks its pipeline"):
        load_latest_model(location)
    save_model(replace(model, metadata=replace(model.metadata, features=[])), location)
    with pytest.raises(ModelUnavailableError, match="no feature list"):
        load_latest_model(location)


def test_probability_is_sigmoid_of_margin(spark, small_fleet):
    rows = training.margin_probability(spark, small_fleet).collect()
    assert all(
        row.probabilidade_irrigar == pytest.approx(1 / (1 + math.exp(-row.margin)))
        for row in rows
    )
    assert all(row.classe == (row.margin > 0) for row in rows)
    assert sum(row.classe == row[LABEL] for row in rows) >= 0.95 * len(rows)


def test_model_without_probabilities_or_margins_returns_only_classes(
    spark, small_fleet, model_at
):
    forest = load_latest_model(model_at)
    df = materialize(training.training_set(spark, small_fleet))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[LABEL], outputCol="features"),
            DecisionTreeRegressor(),
        ]
    )
    inverted_model = replace(
        forest, pipeline=pipeline.fit(df.withColumn("label", 1 - F.col(LABEL)))
    )
    predictions = (
        inverted_model.score(df)
        .select(LABEL, "pred", "proba_irrigar", "margin")
        .distinct()
    )
    assert_same_rows(predictions, [(0, 1, None, None), (1, 0, None, None)])
    n_compared, n_changed = count_changed_predictions(
        df, forest, inverted_model
    ).first()
    assert n_changed > 0.99 * n_compared


def test_tuning_saves_smallest_forest_with_best_accuracy(spark, small_fleet):
    store = Store(spark, small_fleet).branch()
    sizes = [ForestSize(20, 8), ForestSize(10, 8), ForestSize(10, 0)]
    rows = training_jobs.tune_forest(
        store, TRAINING_WINDOW, store.location / "model", sizes=sizes
    ).collect()
    (best,) = [row for row in rows if row.best]
    assert best == min(
        rows, key=lambda row: (-row.n_correct, row.n_trees, row.max_depth)
    )
    assert (
        best.accuracy
        == best.n_correct / best.n_rows
        > 0.95
        > min(row.accuracy for row in rows)
    )
    saved_model = load_latest_model(store.location / "model")
    assert saved_model.metadata.params == {
        "n_trees": best.n_trees,
        "max_depth": best.max_depth,
    }


def test_trains_one_forest_per_greenhouse(spark, fleet):
    store = Store(spark, fleet).branch()
    results = training_jobs.train_per_greenhouse(store, TRAINING_WINDOW)
    expected = f"""SELECT estufa_id, count(*) AS n_rows, count(*) FILTER ({LABEL} = 1) AS n_irrigate,
        if(n_irrigate IN (0, n_rows), 'single_class', 'trained') AS status,
        if(status = 'trained', (n_rows + 3) // 4, NULL) AS n_test
        FROM ({training_sql.TRAINING_SET}) GROUP BY estufa_id"""
    assert_matches_sql(results.drop("n_correct"), fleet, expected)
    assert results.selectExpr("sum(n_correct) / sum(n_test)").first()[0] > 0.95

    greenhouse_id = (
        results.filter("status = 'trained'").orderBy(F.desc("n_rows")).first().estufa_id
    )
    forest = store.read(training_jobs.GREENHOUSE_FORESTS).filter(
        F.col("estufa_id") == greenhouse_id
    )
    scored = per_greenhouse.score_per_greenhouse(
        training.training_set(spark, fleet), forest
    )
    assert scored.filter("pred IS NOT NULL").select(
        "estufa_id"
    ).distinct().collect() == [(greenhouse_id,)]
    _assert_agrees_with_rule(scored, "pred", "proba_irrigar")


def test_per_greenhouse_forests_score_last_complete_rows(spark, small_fleet):
    scored = prediction.predict_per_greenhouse(spark, small_fleet)
    inputs = scored.select("estufa_id", "bucket_ts", *CHANNEL_TO_FEATURE.values())
    assert_same_rows(inputs, run_sql(small_fleet, alignment_sql.LAST_COMPLETE_ROW)[1])
    _assert_agrees_with_rule(
        scored.filter("answered_by = 'own_forest'"), "pred", "proba_irrigar"
    )


def test_downsamples_long_window_and_falls_back_to_rule_without_forest(spark, tmp_path):
    readings = [
        (
            channel,
            ago(minutes=20 * step),
            10 if greenhouse == 2 else 50 - step % 40,
            greenhouse,
        )
        for greenhouse in (1, 2)
        for step in range(400)
        for channel in CHANNELS
    ]
    store = Store(spark, write_store(tmp_path, *readings))
    results = training_jobs.train_per_greenhouse(
        store, TrailingWindow(AS_OF, 7 * 1440), max_rows=100
    )
    assert_same_rows(
        results.select("estufa_id", "n_rows", "status"),
        [(1, 400, "trained"), (2, 400, "single_class")],
    )
    predictions = prediction_jobs.predict_per_greenhouse(
        store, TrailingWindow(AS_OF, 30)
    )
    assert_same_rows(
        predictions.select("estufa_id", "answered_by", "pred"),
        [(1, "own_forest", 0), (2, "rule", 1)],
    )


def test_forest_is_deterministic_across_cluster_sizes(spark, small_fleet, monkeypatch):
    monkeypatch.setattr(fitting, "_FEWEST_ROWS_PER_TASK", 20)
    scores = []
    for cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        df = materialize(training.training_set(spark, small_fleet).repartition(cores))
        scores.append(
            fitting.fit_forest(
                fitting.repartition_for_training(df), ForestSize(10, 3)
            ).score(df)
        )
    assert_same_rows(*scores)


def test_default_param_grid_has_two_tree_counts_and_two_depths():
    assert fitting.CANDIDATE_SIZES == (
        ForestSize(50, 5),
        ForestSize(50, 30),
        ForestSize(200, 5),
        ForestSize(200, 30),
    )


def test_per_greenhouse_split_is_stratified(spark, fleet):
    split = per_greenhouse.split_per_greenhouse(
        training.training_set(spark, fleet)
    ).filter("split IS NOT NULL")
    classes = split.groupBy("estufa_id", LABEL).agg(
        F.expr("count_if(split = 'test') - count(*) / 4 AS excess")
    )
    assert all(abs(row.excess) < 1 for row in classes.collect())


def test_last_complete_rows_are_scored_and_recorded(spark, fleet, model_at):
    scored = prediction.predict_last_complete(spark, fleet)
    inputs = scored.select("estufa_id", "bucket_ts", *CHANNEL_TO_FEATURE.values())
    assert_same_rows(inputs, run_sql(fleet, alignment_sql.LAST_COMPLETE_ROW)[1])
    _assert_agrees_with_rule(scored, "pred", "proba_irrigar")


def test_each_run_overwrites_predictions_and_lists_unscored_greenhouses(
    spark, tmp_path, model_at
):
    store = Store(
        spark,
        write_store(tmp_path, *[(channel, ago(seconds=1), 18) for channel in CHANNELS]),
    )
    for _ in range(2):
        prediction_jobs.predict_last_complete(
            store, model_at, TrailingWindow(AS_OF, 30)
        )
    (record,) = _read_json_records(store, prediction_jobs.LATEST_PREDICTIONS)
    assert record == {
        "estufa_id": 1,
        "timestamp": "2025-06-18T14:59:30.000000Z",
        "source": "db_last_valid_row",
        "features": dict.fromkeys(FEATURES, 18.0),
        "pred": 1,
        "proba_irrigar": pytest.approx(1, abs=0.4),
        "regra_umidade_solo<limiar": 1,
    }
    assert store.read(prediction_jobs.UNSCORED_GREENHOUSES).collect() == [(2,)]


def test_latest_snapshot_is_scored_despite_missing_features(spark, fleet):
    scored = prediction.predict_now(spark, fleet)
    assert_same_rows(
        scored.drop("classe", "probabilidade_irrigar"),
        run_sql(fleet, alignment_sql.LATEST_SNAPSHOT)[1],
    )
    assert scored.filter("probabilidade_irrigar IS NULL").isEmpty()
    _assert_agrees_with_rule(scored, "classe", "probabilidade_irrigar")


def test_dashboard_scores_only_complete_rows(spark, fleet):
    status = prediction.dashboard_status(spark, fleet)
    alert = status.select(
        "estufa_id", "window_minutes", "bucket_ts", "umid_solo", "status"
    )
    assert_matches_sql(
        alert, fleet, f"SELECT * EXCLUDE message FROM ({monitoring_sql.SOIL_ALERT})"
    )
    for row in status.collect():
        missing_features = {
            CHANNEL_TO_FEATURE[channel] for channel in CHANNELS if row[channel] is None
        }
        assert row.missing == [
            feature for feature in FEATURES if feature in missing_features
        ]
        if missing_features:
            assert row.pred is None and row.confidence is None
        else:
            assert row.pred == (row.status == "low") and 0.5 <= row.confidence <= 1


def test_csv_rows_are_scored_only_if_complete(spark, unruly_fleet):
    scored = prediction.predict_manual_features(spark, unruly_fleet)
    assert_matches_sql(
        scored.select(scored.columns[:8]),
        unruly_fleet,
        prediction_sql.PARSE_FEATURE_FILES,
    )
    for row in scored.collect():
        assert row.missing == [feature for feature in FEATURES if row[feature] is None]
        assert (
            (row.pred is None)
            == (row.proba_irrigar is None)
            == (row.regra is None)
            == bool(row.missing)
        )
    _assert_agrees_with_rule(scored, "pred", "proba_irrigar")


def test_scores_csv_files_with_different_headers(spark, tmp_path, model_at):
    (tmp_path / "a.csv").write_text(
        f"\N{BYTE ORDER MARK}{','.join(FEATURES)}\r\n25,450,28,60,18,30\r\n25,450\r\n"
    )
    (tmp_path / "b.csv").write_text(
        f"{','.join(reversed(FEATURES))}\n30,70,60,28,450,25\n"
    )
    store = Store(spark, tmp_path / "store")
    prediction_jobs.predict_manual_features(
        store, model_at, read_csv_files(spark, str(tmp_path))
    )
    records = _read_json_records(store, prediction_jobs.MANUAL_PREDICTIONS)
    actual = [
        (Path(record["file"]).name, record["source"], record["pred"])
        for record in records
    ]
    assert sorted(actual) == [("a.csv", "manual", 1), ("b.csv", "manual", 0)]


def test_each_json_request_is_scored_or_rejected_exactly_once(
    spark, unruly_fleet, model_at
):
    store = Store(spark, unruly_fleet).branch()
    requests = store.read(SCORING_REQUESTS)
    for batch in (requests.filter("pedido_id < 40"), requests):
        prediction_jobs.score_payloads(store, model_at, batch)
    scored = store.read(prediction_jobs.SCORED_PAYLOADS)
    samples = scored.select("pedido_id", "pos", *CHANNEL_TO_FEATURE.values())
    assert_matches_sql(samples, unruly_fleet, prediction_sql.PARSE_FEATURE_PAYLOADS)
    assert scored.filter("probabilidade_irrigar IS NULL").isEmpty()
    unscored = (
        requests.filter("formato = 'json'")
        .select("pedido_id")
        .subtract(scored.select("pedido_id"))
    )
    assert_same_rows(
        store.read(prediction_jobs.REJECTED_PAYLOADS).select("pedido_id"), unscored
    )


def test_payload_predictions_agree_with_rule(spark, fleet):
    _assert_agrees_with_rule(
        prediction.score_feature_payloads(spark, fleet),
        "classe",
        "probabilidade_irrigar",
    )


def test_history_is_logged_once_per_model(spark, small_fleet, model_at):
    store = Store(spark, small_fleet).branch()
    initial_count = store.read(PREDICTIONS).count()
    prediction_jobs.score_history(store, model_at)
    scored = prediction_jobs.score_history(store, model_at)
    expected = f"SELECT estufa_id, bucket_ts, umid_solo FROM ({alignment_sql.ALIGN_READINGS}) WHERE COLUMNS(*) NOTNULL"
    assert_same_rows(
        scored.select("estufa_id", "bucket_ts", "umidade_solo"),
        run_sql(small_fleet, expected)[1],
    )
    _assert_agrees_with_rule(scored, "pred", "proba_irrigar")
    assert all(
        row.confident == (max(row.proba_irrigar, 1 - row.proba_irrigar) >= 0.75)
        for row in scored.collect()
    )

    log = store.read(PREDICTIONS)
    assert (
        log.select("id").distinct().count()
        == log.count()
        == initial_count + scored.count()
    )
    latest = log.orderBy(F.desc("id")).first()
    assert (
        list(json.loads(latest.features_utilizadas)) == list(FEATURES)
        and 50 <= latest.confianca <= 100
    )
    assert (
        latest.modelo_versao == load_latest_model(model_at).metadata.version
        and len(latest.modelo_versao) <= 20
    )


def test_forecast_predicts_upcoming_dry_soil(spark, tmp_path):
    """Soil moisture in each greenhouse drops five points per hour and resets to 70 every twelve hours."""

    def moisture_at(greenhouse: int, minutes_ago: int) -> float:
        return round(70 - (90 * greenhouse - minutes_ago) % 720 / 12, 4)

    greenhouses = range(1, 9)
    readings = [
        (
            channel,
            ago(minutes=minute),
            moisture_at(greenhouse, minute) if channel == "umid_solo" else 25,
            greenhouse,
        )
        for greenhouse in greenhouses
        for minute in range(-60, 4000, 10)
        for channel in CHANNELS
    ]
    store = Store(spark, write_store(tmp_path, *readings, **make_registry(greenhouses)))
    model_location = store.location / "model"
    forecasts = prediction_jobs.forecast_irrigation_need(
        store, model_location, AS_OF, horizons=[2, 6]
    ).collect()

    assert len(forecasts) == 16 and {row.bucket_ts for row in forecasts} == {NOW}
    correct = [
        row.pred == (moisture_at(row.estufa_id, -60 * row.horizonte_horas) < 30)
        for row in forecasts
    ]
    assert sum(correct) >= 14
    assert {row.answered_by for row in forecasts} == {"model"}
    assert all(
        row.accuracy > 0.9 > 0.7 > max(row.no_change_accuracy, row.never_dry_accuracy)
        for row in forecasts
    )
    logged = store.read(PREDICTIONS).select(
        "estufa_id", "horizonte_horas", "valor_predito"
    )
    assert_same_rows(
        logged,
        [(row.estufa_id, row.horizonte_horas, str(row.pred)) for row in forecasts],
    )


def test_forecast_skips_stale_inputs_and_matches_or_beats_baselines(spark, fleet):
    forecasts = prediction.forecast_irrigation_need(spark, fleet).collect()
    assert {"stale", "model"} < {row.answered_by for row in forecasts}
    for row in forecasts:
        assert (row.answered_by == "stale") == (row.due_ts <= NOW) == (row.pred is None)
        if row.pred is not None and row.n_tested:
            best_accuracy = max(
                row.model_accuracy, row.no_change_accuracy, row.never_dry_accuracy
            )
            assert row.accuracy == row[f"{row.answered_by}_accuracy"] == best_accuracy
