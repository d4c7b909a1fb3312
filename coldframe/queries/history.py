"""Queries over the full reading history: soil moisture, daily summaries, alerts and data quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coldframe.operators import align, history, quality
from coldframe.plans import alerts, views
from coldframe.queries.common import AS_OF, create_scratch_store
from coldframe.sources.catalog import GREENHOUSES, READINGS, SENSORS
from coldframe.sources.store import Store


def _read_readings_and_sensors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    store = Store(spark, data_dir)
    return store.read(READINGS), store.read(SENSORS)


def dry_soil_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a greenhouse's soil moisture stayed below the alert threshold."""
    return history.dry_soil_episodes(views.read_soil_series(Store(spark, data_dir)))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the soil alert would have fired at each configurable threshold."""
    return history.threshold_sweep(views.read_soil_series(Store(spark, data_dir)))


def daily_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each channel by day at the greenhouse, crop and fleet levels."""
    store = Store(spark, data_dir)
    return history.daily_kpi_rollup(views.aligned(store), store.read(GREENHOUSES))


def channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide daily lower, median and upper quantiles of each channel."""
    return history.channel_quantiles(
        views.read_greenhouse_readings(Store(spark, data_dir))
    )


def range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return alerts for readings outside their sensor type's range."""
    return alerts.raise_range_alerts(create_scratch_store(spark, data_dir)).select(
        "leitura_id",
        "sensor_id",
        "timestamp_alerta",
        "side",
        "valor_lido",
        "valor_esperado_min",
        "valor_esperado_max",
        "n_suppressed",
    )


def crop_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open and resolved alerts for periods outside the ideal ranges of each greenhouse's crop."""
    return alerts.refresh_crop_alerts(create_scratch_store(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings by sensor and timestamp."""
    return quality.duplicate_readings(Store(spark, data_dir).read(READINGS))


def data_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each greenhouse's latest reading timestamp and its age at ``as_of``."""
    store = Store(spark, data_dir)
    return quality.data_freshness(
        store.read(READINGS), store.read(SENSORS), store.read(GREENHOUSES), as_of
    )


def sensor_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find gaps of more than ten reading intervals in each sensor's readings."""
    return quality.sensor_outages(*_read_readings_and_sensors(spark, data_dir), as_of)


def fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observed, forward-filled and missing values in each aligned channel."""
    store = Store(spark, data_dir)
    return quality.fill_audit(
        align.bucket_history(
            views.prepare_readings_for_alignment(store, store.read(READINGS))
        )
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion latency quantiles for each greenhouse."""
    return quality.compute_arrival_delays(*_read_readings_and_sensors(spark, data_dir))


def active_sensors_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct active sensors and greenhouses per hour, and sensors over the trailing 24 hours."""
    return quality.estimate_active_sensors(*_read_readings_and_sensors(spark, data_dir))
