"""Queries that run a stream over the available input files and return its output table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coldframe.domain import MonitorSettings
from coldframe.plans.alignment import aligned_series_spec
from coldframe.plans.prediction import SCORED_PAYLOADS
from coldframe.queries.common import (
    AS_OF,
    input_path,
    read_optional_permits,
    create_scratch_store,
)
from coldframe.queries.session_model import get_model_location
from coldframe.sources.catalog import (
    BATCHES,
    READINGS,
    SAMPLES,
    SCORING_REQUESTS,
    TableSpec,
)
from coldframe.sources.store import Store
from coldframe.streaming import control, monitor, requests, series
from coldframe.streaming.runner import Feed


def _setup_stream(
    spark: SparkSession, data_dir: str, source: TableSpec
) -> tuple[Store, Feed]:
    store = create_scratch_store(spark, data_dir, READINGS)
    return store, Feed(input_path(data_dir, source), (store.location / "progress").path)


def _read_stream_output(store: Store, spec: TableSpec) -> DataFrame:
    """Read a stream's output table. Without input files the table is never created, so treat it as empty."""
    return store.table(spec).read_or_empty().select(*spec.columns)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream batches into an empty store and return the appended readings."""
    store, source = _setup_stream(spark, data_dir, BATCHES)
    requests.start_ingest(store, source).awaitTermination()
    columns = [
        "batch_id",
        "pos",
        "sensor_id",
        "valor",
        "timestamp_leitura",
        "status_leitura",
        "created_at",
    ]
    return store.table(READINGS).read_or_empty().select(*columns)


def stream_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream samples and return the final control decision for each cycle."""
    store, source = _setup_stream(spark, data_dir, SAMPLES)
    control.start_control(
        store, source, read_optional_permits(spark, data_dir)
    ).awaitTermination()
    columns = [
        "estufa_id",
        "cycle_ts",
        "temp_ar",
        "umid_solo",
        "co2",
        "vent_open",
        "published",
        "irrigate",
    ]
    return _read_stream_output(store, control.LIVE_DECISIONS).select(*columns)


def stream_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and return the last values in each 30-second bucket."""
    store, source = _setup_stream(spark, data_dir, READINGS)
    series.start_buckets(store, source).awaitTermination()
    return _read_stream_output(store, series.LIVE_BUCKETS)


def stream_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and return the aligned, forward-filled table."""
    store, source = _setup_stream(spark, data_dir, READINGS)
    series.start_forward_fill(store, source).awaitTermination()
    return _read_stream_output(store, aligned_series_spec().spec)


def stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and return a snapshot of the latest reading per sensor."""
    store, source = _setup_stream(spark, data_dir, READINGS)
    series.start_latest_values(store, source).awaitTermination()
    return _read_stream_output(store, series.LATEST_VALUES)


def stream_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and return the log of soil alerts raised and cleared."""
    store, source = _setup_stream(spark, data_dir, READINGS)
    series.start_alert_changes(store, source).awaitTermination()
    return _read_stream_output(store, series.ALERT_CHANGES)


def stream_monitor(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream readings and return the KPIs and soil status of each greenhouse."""
    store, source = _setup_stream(spark, data_dir, READINGS)
    monitor.start_monitor(store, source, MonitorSettings(as_of)).awaitTermination()
    return _read_stream_output(store, monitor.LIVE_STATUS)


def stream_score_payloads(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream JSON scoring requests and return their predictions."""
    store, source = _setup_stream(spark, data_dir, SCORING_REQUESTS)
    requests.start_scoring(
        store, source, get_model_location(spark, data_dir, as_of)
    ).awaitTermination()
    columns = [
        "pedido_id",
        "pos",
        "umidade_solo",
        "n_missing",
        "classe",
        "probabilidade_irrigar",
    ]
    return _read_stream_output(store, SCORED_PAYLOADS).select(*columns)
