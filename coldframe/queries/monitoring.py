"""Monitoring queries for the current state of each greenhouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coldframe.domain import (
    PREDICTION_MINUTES,
    SOIL_CHANNEL,
    SOIL_THRESHOLD,
    MonitorSettings,
    TrailingWindow,
)
from coldframe.operators import align, monitor, quality
from coldframe.plans import registry, views
from coldframe.queries.common import AS_OF, create_scratch_store
from coldframe.sources.catalog import GREENHOUSES, READINGS, SENSORS
from coldframe.sources.store import Store


def _read_monitor_frame(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return views.read_monitor_frame(Store(spark, data_dir), MonitorSettings(as_of))


def fallback_window(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last hour of readings per greenhouse, falling back to a wider window if there are none."""
    store = Store(spark, data_dir)
    settings = MonitorSettings(as_of)
    return monitor.fallback_window(
        store.read(READINGS, settings.widest), store.read(SENSORS), settings.windows
    )


def align_all_sensors(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return recent aligned values for all reporting sensors, including unregistered ones and non-channel types."""
    return views.read_all_sensor_cells(Store(spark, data_dir), MonitorSettings(as_of))


def soil_alert(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    threshold: float = SOIL_THRESHOLD,
) -> DataFrame:
    """Flag the greenhouses that currently need irrigation. ``threshold`` must be between 5 and 100."""
    settings = MonitorSettings(as_of, threshold=threshold)
    alerts = monitor.soil_alert(
        views.read_monitor_frame(Store(spark, data_dir), settings), threshold
    )
    return alerts.select(
        "estufa_id", "window_minutes", "bucket_ts", SOIL_CHANNEL, "status", "message"
    )


def kpi_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest value, window mean and unit per greenhouse and channel."""
    return monitor.kpi_summary(_read_monitor_frame(spark, data_dir, as_of)).drop(
        "window_minutes"
    )


def chart_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the data points for each greenhouse's four line charts."""
    return monitor.chart_series(_read_monitor_frame(spark, data_dir, as_of))


def tail_rows(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the latest 200 aligned rows per greenhouse from the last 24 hours."""
    day_window = MonitorSettings(as_of).widest
    return monitor.tail_rows(
        views.read_monitor_frame(
            Store(spark, data_dir), MonitorSettings(as_of, day_window.minutes)
        )
    )


def irrigation_priority(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten driest greenhouses with an active soil alert for each crop."""
    return monitor.irrigation_priority(
        soil_alert(spark, data_dir, as_of), Store(spark, data_dir).read(GREENHOUSES)
    )


def compare_latest_views(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare soil moisture across the latest snapshot, the monitoring view and the last complete row."""
    store = Store(spark, data_dir)
    return monitor.compare_latest_views(
        snapshot=views.latest_snapshot(store, [SOIL_CHANNEL]),
        dashboard=align.get_latest_row(_read_monitor_frame(spark, data_dir, as_of)),
        complete=align.get_last_complete_row(
            views.aligned(store, TrailingWindow(as_of, PREDICTION_MINUTES))
        ),
    )


def channel_coverage(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    minutes: int = PREDICTION_MINUTES,
    by_id: Mapping[int, str] | None = None,
    by_code: Mapping[str, str] | None = None,
) -> DataFrame:
    """Report which channels of each greenhouse lack a sensor or recent readings. Mappings are not persisted."""
    store = create_scratch_store(spark, data_dir)
    if by_id or by_code:
        registry.map_channels(store, by_id, by_code)
    views.warn_if_no_channels(store)
    tables = (
        store.read(READINGS),
        views.read_sensor_dimension(store),
        store.read(GREENHOUSES),
    )
    return quality.channel_coverage(*tables, TrailingWindow(as_of, minutes))
