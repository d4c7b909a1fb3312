"""Streaming time series of readings: latest values, time buckets, forward fill and the alert change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coldframe.domain import CHANNELS, SOIL_CHANNEL, SOIL_THRESHOLD, Grid
from coldframe.functions.rules import soil_status
from coldframe.operators.align import observation_struct
from coldframe.operators.incremental import build_observation_rows, with_channel_values
from coldframe.plans import views
from coldframe.plans.alignment import (
    BUCKET_FIELDS,
    BUCKET_KEY,
    CHANNEL_TYPES,
    IncrementalSeries,
    bucket_table_spec,
    aligned_series_spec,
)
from coldframe.plans.writes import merge_with_stored
from coldframe.sources.catalog import READINGS, TableSpec, fields
from coldframe.sources.store import Store
from coldframe.sources.table import WITHDRAWN
from coldframe.streaming.runner import Feed

LATEST_VALUES = TableSpec(
    "latest_values",
    fields(
        sensor_id="bigint",
        leitura_id="bigint",
        valor="decimal(10,4)",
        timestamp_leitura="timestamp",
        n_readings="bigint",
    ),
    key=("sensor_id",),
)
LIVE_BUCKETS = bucket_table_spec("buckets_live", CHANNELS, CHANNEL_TYPES)
ALERT_CHANGES = TableSpec(
    "soil_alert_changes",
    BUCKET_FIELDS + fields(status="string", umid_solo="double"),
    key=BUCKET_KEY,
    day_of="bucket_ts",
)


def start_latest_values(store: Store, source: Feed) -> StreamingQuery:
    """Upsert each sensor's latest reading and reading count. The state is one row per sensor and never expires."""
    by_sensor = source.read(store.spark, READINGS).groupBy("sensor_id")
    latest_df = by_sensor.agg(
        F.max(observation_struct()).alias("newest"), F.count("*").alias("n_readings")
    ).selectExpr(
        "sensor_id",
        "newest.id AS leitura_id",
        "newest.valor",
        "newest.at AS timestamp_leitura",
        "n_readings",
    )
    return source.start(latest_df, store.table(LATEST_VALUES).upsert, mode="update")


def start_buckets(store: Store, source: Feed, grid: Grid = Grid()) -> StreamingQuery:
    """Upsert each greenhouse's latest value per channel and time bucket, without forward filling."""
    table = store.table(LIVE_BUCKETS)

    def upsert_batch(batch_df: DataFrame) -> None:
        updates_df = build_observation_rows(
            views.prepare_readings_for_alignment(store, batch_df, grid), grid, CHANNELS
        )
        table.upsert(
            with_channel_values(merge_with_stored(updates_df, table), CHANNELS)
        )

    return source.start(source.read(store.spark, READINGS), upsert_batch)


def start_forward_fill(
    store: Store, source: Feed, grid: Grid = Grid()
) -> StreamingQuery:
    """Incrementally update the live aligned table to match a batch alignment of all readings received so far."""
    series = aligned_series_spec(grid)
    readings_df = source.read(store.spark, READINGS)
    return source.start(readings_df, lambda batch_df: series.merge(store, batch_df))


def build_live_soil_status(
    threshold: float = SOIL_THRESHOLD, grid: Grid = Grid()
) -> IncrementalSeries:
    """Build the soil series with a status and a status-change flag for each point. The initial status is 'ok'."""

    def flag_status_changes(points_df: DataFrame, window: WindowSpec) -> DataFrame:
        status_df = with_channel_values(points_df, [SOIL_CHANNEL]).withColumn(
            "status", soil_status(SOIL_CHANNEL, threshold)
        )
        return status_df.withColumn(
            "is_change", F.col("status") != F.lag("status", default="ok").over(window)
        )

    derived_columns = {
        SOIL_CHANNEL: "double",
        "status": "string",
        "is_change": "boolean",
    }
    return IncrementalSeries(
        "soil_status_live",
        [SOIL_CHANNEL],
        derived_columns,
        flag_status_changes,
        1,
        grid,
    )


def start_alert_changes(
    store: Store, source: Feed, threshold: float = SOIL_THRESHOLD
) -> StreamingQuery:
    """Log each time a soil alert is raised or cleared. A late-arriving reading may add or retract an entry."""
    series = build_live_soil_status(threshold)

    def log_changes(points_df: DataFrame) -> None:
        changes_df = points_df.filter("is_change OR change_type = 'updated'")
        store.table(ALERT_CHANGES).upsert(
            changes_df.selectExpr(
                *ALERT_CHANGES.columns, f"NOT is_change AS {WITHDRAWN}"
            )
        )

    def merge_batch(batch_df: DataFrame) -> None:
        series.merge(store, batch_df, log_changes)

    return source.start(source.read(store.spark, READINGS), merge_batch)
