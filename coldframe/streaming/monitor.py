"""The monitoring view's KPIs, soil alert and prediction, refreshed as readings arrive."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coldframe.domain import CHANNELS, SOIL_CHANNEL, MonitorSettings
from coldframe.functions.rules import soil_status
from coldframe.ml.scoring import with_prediction_confidence
from coldframe.operators.align import OBSERVATION_SCHEMA, get_latest_row
from coldframe.operators.joins import prefilter
from coldframe.operators.monitor import (
    ANY_SENSOR,
    build_frame_from_cells,
    kpi_summary,
    monitor_cells,
)
from coldframe.operators.registry import attach_channel
from coldframe.plans import views
from coldframe.plans.alignment import BUCKET_FIELDS
from coldframe.plans.dashboard import load_optional_model
from coldframe.sources.catalog import READINGS, TableSpec, fields
from coldframe.sources.files import Location
from coldframe.sources.scratch import materialize
from coldframe.sources.store import Store
from coldframe.sources.table import WITHDRAWN
from coldframe.streaming.runner import Feed

RECENT_CELLS = TableSpec(
    "monitor_cells",
    BUCKET_FIELDS
    + fields(
        **dict.fromkeys((*CHANNELS, ANY_SENSOR), OBSERVATION_SCHEMA),
        newest_ts="timestamp",
    ),
    day_of="newest_ts",
)
LIVE_STATUS = TableSpec(
    "monitor_status",
    fields(
        estufa_id="bigint",
        channel="string",
        window_minutes="int",
        latest="double",
        mean="double",
        status="string",
    ),
    key=("estufa_id", "channel"),
)
LIVE_PREDICTIONS = TableSpec(
    "monitor_predictions",
    fields(
        estufa_id="bigint",
        bucket_ts="timestamp",
        missing="array<string>",
        pred="int",
        confidence="double",
    ),
    key=("estufa_id",),
)


def _select_retained_cells(readings: DataFrame, settings: MonitorSettings) -> DataFrame:
    """Aggregate readings from the start of the widest window onward into cells.

    Each timestamp after ``settings.as_of`` gets its own row, since a later refresh may use any of them as its cutoff.
    """
    measured_at = F.col("timestamp_leitura")
    retained = readings.filter(measured_at >= settings.widest.start)
    retained = retained.withColumn(
        "_ahead", F.when(measured_at > settings.as_of, measured_at)
    )
    cells = monitor_cells(retained, keys=["estufa_id", "_ahead"]).drop("_ahead")
    return cells.withColumn("newest_ts", F.col(f"{ANY_SENSOR}.at"))


def _compute_status(frame: DataFrame, threshold: float) -> DataFrame:
    status = F.when(F.col("channel") == SOIL_CHANNEL, soil_status("latest", threshold))
    return kpi_summary(frame).withColumn("status", status).select(*LIVE_STATUS.columns)


def _retract_stale_channels(status: DataFrame, frame: DataFrame) -> DataFrame:
    """Add tombstones for the channels missing from each greenhouse's status.

    When a narrower window is selected, channels that only had readings in the previous, wider one must be deleted.
    """
    all_channels = (
        frame.select("estufa_id")
        .distinct()
        .withColumn("channel", F.explode(F.lit(list(CHANNELS))))
    )
    return all_channels.join(status, list(LIVE_STATUS.key), "left").withColumn(
        WITHDRAWN, F.isnull("window_minutes")
    )


def refresh_monitor(
    store: Store,
    readings: DataFrame,
    settings: MonitorSettings,
    model_at: Location | None,
    clock_moved: bool,
) -> None:
    """Ingest new readings and recompute results for the affected greenhouses, or for all of them if ``clock_moved``."""
    new_cells = _select_retained_cells(
        attach_channel(readings, views.read_sensor_dimension(store)), settings
    )
    cells_table = store.table(RECENT_CELLS)
    affected_ids = cells_table.append(new_cells).select("estufa_id").distinct()
    if any(day < settings.widest.days[0] for day in cells_table.days()):
        cells_table.drop_before(settings.widest.start)
    cells = store.read(RECENT_CELLS, settings.widest).drop("newest_ts")
    if not clock_moved:
        cells = prefilter(cells, affected_ids, ["estufa_id"]).join(
            affected_ids, "estufa_id", "left_semi"
        )
    frame = materialize(build_frame_from_cells(cells, settings.windows))

    status = _compute_status(frame, settings.threshold)
    results = {
        LIVE_STATUS: status if clock_moved else _retract_stale_channels(status, frame)
    }
    if model := load_optional_model(model_at):
        predictions = with_prediction_confidence(get_latest_row(frame), model)
        results[LIVE_PREDICTIONS] = predictions.select(*LIVE_PREDICTIONS.columns)
    for spec, result_df in results.items():
        table = store.table(spec)
        (table.replace if clock_moved else table.upsert)(result_df)


def start_monitor(
    store: Store,
    source: Feed,
    settings: MonitorSettings,
    model_at: Location | None = None,
    follow_clock: bool = False,
) -> StreamingQuery:
    """Start a streaming query that updates the status table and, given a saved model, the predictions table.

    Each micro-batch is evaluated as of ``settings.as_of``, or as of its processing time if ``follow_clock`` is set.
    """

    def process_batch(readings: DataFrame) -> None:
        batch_settings = (
            replace(settings, as_of=datetime.now(timezone.utc))
            if follow_clock
            else settings
        )
        refresh_monitor(
            store, readings, batch_settings, model_at, clock_moved=follow_clock
        )

    return source.start(source.read(store.spark, READINGS), process_batch)
