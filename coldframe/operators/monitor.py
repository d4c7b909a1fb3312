"""The monitoring view: each greenhouse's recent frame, and the alert, KPIs, charts and tables derived from it.

A frame covers one trailing window, so its row count is bounded (2,881 for a day) regardless of how many readings the
greenhouse sent. This makes it safe to partition the window functions here by greenhouse alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coldframe.domain import (
    CHANNELS,
    DISPLAY_UNITS,
    SOIL_CHANNEL,
    SOIL_THRESHOLD,
    Grid,
    TrailingWindow,
)
from coldframe.functions.rules import soil_message, soil_status
from coldframe.functions.timestamps import in_window
from coldframe.operators.align import (
    channel_conditions,
    extract_cell_values,
    forward_fill,
    get_latest_row,
    merge_cells,
    pivot_latest_observations,
    downsample_readings,
)
from coldframe.operators.joins import lookup_join, prefilter
from coldframe.operators.registry import attach_crop, sensor_label
from coldframe.sources.scratch import materialize

ANY_SENSOR = "any_sensor"
CHARTED_CHANNELS = ("umid_solo", "temp_ar", "umid_ar", "luz")
TAIL_ROWS = 200


def _time_ordered_window() -> WindowSpec:
    return Window.partitionBy("estufa_id").orderBy("bucket_ts")


def _filter_to_widest_window(
    readings: DataFrame, windows: Sequence[TrailingWindow]
) -> DataFrame:
    return readings.filter(
        in_window("timestamp_leitura", max(windows, key=lambda window: window.minutes))
    )


def _choose_window(
    latest_ts: Column, windows: Sequence[TrailingWindow]
) -> dict[str, Column]:
    """Return ``window_minutes`` and ``_start`` for the first window starting at or before a group's latest reading."""

    def get_window_value(getter: Callable[[TrailingWindow], object]) -> Column:
        return F.coalesce(
            *[F.when(latest_ts >= window.start, getter(window)) for window in windows]
        )

    return {
        "window_minutes": get_window_value(lambda window: window.minutes),
        "_start": get_window_value(lambda window: window.start),
    }


def _filter_to_chosen_window(
    buckets: DataFrame, latest_ts_col: str, windows: Sequence[TrailingWindow]
) -> DataFrame:
    """Keep the buckets whose latest reading falls within their greenhouse's window."""
    with_latest = buckets.withColumn(
        "_newest", F.max(latest_ts_col).over(Window.partitionBy("estufa_id"))
    )
    return with_latest.withColumns(_choose_window(F.col("_newest"), windows)).filter(
        F.col(latest_ts_col) >= F.col("_start")
    )


def _assign_sensor_windows(
    readings: DataFrame, sensor_dim: DataFrame, windows: Sequence[TrailingWindow]
) -> DataFrame:
    """Return each sensor in ``readings`` with its attributes and its greenhouse's ``window_minutes`` and ``_start``."""
    per_sensor = readings.groupBy("sensor_id").agg(
        F.max("timestamp_leitura").alias("newest")
    )
    # Null join keys never match, so unregistered sensors use an empty string as their group key.
    sensors = materialize(
        lookup_join(per_sensor, sensor_dim, "sensor_id", "left", spread=())
    )
    sensors = sensors.withColumn("_group", F.expr("nvl(string(estufa_id), '')"))
    latest_per_group = sensors.groupBy("_group").agg(F.max("newest").alias("_newest"))
    joined = lookup_join(sensors, latest_per_group, "_group", spread=["sensor_id"])
    return joined.withColumns(_choose_window(F.col("_newest"), windows)).drop(
        "_group", "newest", "_newest"
    )


def _prune_old_readings(
    readings: DataFrame, sensor_windows: DataFrame, first_window: TrailingWindow
) -> DataFrame:
    """Drop older readings before any shuffle for greenhouses that use the first window, which is the common case."""
    fallback_sensors = sensor_windows.filter(F.col("_start") < first_window.start)
    return prefilter(
        readings,
        fallback_sensors,
        ["sensor_id"],
        unless=F.col("timestamp_leitura") >= first_window.start,
    )


def fallback_window(
    readings: DataFrame, sensors: DataFrame, windows: Sequence[TrailingWindow]
) -> DataFrame:
    """Return each greenhouse's readings in its first non-empty window. Unregistered sensors form one group."""
    recent = _filter_to_widest_window(readings, windows)
    sensor_windows = _assign_sensor_windows(
        recent, sensors.selectExpr("id AS sensor_id", "estufa_id"), windows
    )
    windowed = lookup_join(
        _prune_old_readings(recent, sensor_windows, windows[0]),
        sensor_windows,
        "sensor_id",
    )
    windowed = windowed.filter("timestamp_leitura >= _start")
    return windowed.select(
        "id", "estufa_id", "window_minutes", "sensor_id", "valor", "timestamp_leitura"
    )


def monitor_cells(
    readings: DataFrame, grid: Grid = Grid(), keys: Sequence[str] = ("estufa_id",)
) -> DataFrame:
    """Pivot readings with ``estufa_id`` and ``channel`` into a cell column per channel, plus ``any_sensor``."""
    return pivot_latest_observations(
        readings,
        keys,
        {**channel_conditions(), ANY_SENSOR: "TRUE"},
        grid.bucket_seconds,
    )


def build_frame_from_cells(
    cells: DataFrame, windows: Sequence[TrailingWindow], grid: Grid = Grid()
) -> DataFrame:
    """Build the ``build_monitor_frame`` result from cells, which must contain no readings after the windows end.

    Filtering after bucketing is exact: if any of a bucket's readings for a channel is in the window, so is the latest.
    """
    windowed = _filter_to_chosen_window(
        merge_cells(cells, ["estufa_id"]), f"{ANY_SENSOR}.at", windows
    )
    value_exprs = [
        f"if({channel}.at >= _start, {channel}.valor, NULL) AS {channel}"
        for channel in CHANNELS
    ]
    observed = windowed.selectExpr(
        "estufa_id", "window_minutes", "bucket_ts", *value_exprs
    )
    return forward_fill(observed, _time_ordered_window(), grid.fill_limit)


def build_monitor_frame(
    readings: DataFrame,
    sensor_dim: DataFrame,
    windows: Sequence[TrailingWindow],
    grid: Grid = Grid(),
) -> DataFrame:
    """Return (estufa_id, window_minutes, bucket_ts, six channels) over each greenhouse's first non-empty window.

    Readings from other sensor types have no column, but they still create rows that count toward the fill limit.
    """
    recent = _filter_to_widest_window(readings, windows)
    sensor_windows = _assign_sensor_windows(
        recent, sensor_dim.drop("codigo_sensor"), windows
    ).filter("estufa_id IS NOT NULL")
    downsampled = downsample_readings(
        _prune_old_readings(recent, sensor_windows, windows[0]), grid
    )
    windowed = lookup_join(downsampled, sensor_windows, "sensor_id", spread=()).filter(
        "timestamp_leitura >= _start"
    )
    cells = pivot_latest_observations(
        windowed,
        ["estufa_id", "window_minutes"],
        channel_conditions(),
        grid.bucket_seconds,
    )
    return forward_fill(
        extract_cell_values(cells), _time_ordered_window(), grid.fill_limit
    )


def align_all_sensors(
    readings: DataFrame,
    sensor_dim: DataFrame,
    windows: Sequence[TrailingWindow],
    grid: Grid = Grid(),
) -> DataFrame:
    """Build monitoring frames covering every reporting sensor, in long format with one row per populated cell.

    Series are named by channel, falling back to the sensor label. Unregistered sensors share a frame with null
    ``estufa_id``. The number of series is unbounded, so the frame is never pivoted to wide format. Each observation is
    instead forward-filled by copying it to the next few frame rows.
    """
    labeled = lookup_join(
        downsample_readings(_filter_to_widest_window(readings, windows), grid),
        sensor_dim,
        "sensor_id",
        "left",
        spread=(),
    )
    labeled = labeled.withColumn("series", F.coalesce("channel", sensor_label()))
    cells = materialize(
        pivot_latest_observations(
            labeled, ["estufa_id", "series"], {"seen": "TRUE"}, grid.bucket_seconds
        )
    )

    buckets = cells.groupBy("estufa_id", "bucket_ts").agg(
        F.max("seen.at").alias("newest")
    )
    fill_targets = F.collect_list("bucket_ts").over(
        _time_ordered_window().rowsBetween(0, grid.fill_limit)
    )
    row_key = F.struct("estufa_id", "bucket_ts").alias("_row")
    frame_rows = _filter_to_chosen_window(buckets, "newest", windows).select(
        row_key, "_start", fill_targets.alias("_reach")
    )

    observed = (
        cells.select("*", row_key).join(frame_rows, "_row").filter("seen.at >= _start")
    )
    superseded_at = F.lead("bucket_ts").over(
        Window.partitionBy("estufa_id", "series").orderBy("seen.at", "seen.id")
    )
    exploded = observed.withColumn("_until", superseded_at).withColumn(
        "_target", F.explode("_reach")
    )
    return exploded.filter("_until IS NULL OR _target < _until").selectExpr(
        "estufa_id",
        "_target AS bucket_ts",
        "series",
        "seen.valor",
        "_target > bucket_ts AS filled",
    )


def pivot_greenhouse_cells(cells: DataFrame, estufa_id: int | None) -> DataFrame:
    """Pivot one greenhouse's cells from ``align_all_sensors`` to a column per series, oldest row first."""
    greenhouse_cells = cells.filter(F.col("estufa_id").eqNullSafe(estufa_id))
    return (
        greenhouse_cells.groupBy("bucket_ts")
        .pivot("series")
        .agg(F.first("valor"))
        .orderBy("bucket_ts")
    )


def soil_alert(frame: DataFrame, threshold: float = SOIL_THRESHOLD) -> DataFrame:
    """Return each frame's latest row with ``status`` and ``message``. Both are null if soil moisture is unknown."""
    alert_cols = {
        "status": soil_status(SOIL_CHANNEL, threshold),
        "message": soil_message(SOIL_CHANNEL, threshold),
    }
    return get_latest_row(frame).withColumns(alert_cols)


def kpi_summary(frame: DataFrame) -> DataFrame:
    """Return the latest value, filled-frame mean and unit per channel with data. ``mean`` is null if ``latest`` is."""
    kpi_structs = ", ".join(
        f"""struct('{channel}' AS channel, max_by({channel}, bucket_ts) AS latest, avg({channel}) AS mean,
            '{DISPLAY_UNITS[channel]}' AS unit)"""
        for channel in CHANNELS
    )
    summary = frame.groupBy("estufa_id", "window_minutes").agg(
        F.expr(f"array({kpi_structs})").alias("kpis")
    )
    channel_kpis = summary.select(
        "estufa_id", "window_minutes", F.inline("kpis")
    ).filter("mean IS NOT NULL")
    return channel_kpis.withColumn("mean", F.expr("if(latest IS NULL, NULL, mean)"))


def chart_series(
    frame: DataFrame, channels: Sequence[str] = CHARTED_CHANNELS
) -> DataFrame:
    """Unpivot each greenhouse's channels that have data into numbered points. Nulls are kept to mark gaps."""
    full_window = _time_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {
        f"_n_{channel}": F.count(channel).over(full_window) for channel in channels
    }
    numbered = frame.withColumns(
        {"point_no": F.row_number().over(_time_ordered_window()), **counts}
    )
    point_structs = ", ".join(
        f"struct('{name}' AS channel, {name} AS valor, _n_{name} > 0 AS was_read)"
        for name in channels
    )
    unpivoted = numbered.selectExpr(
        "estufa_id", "bucket_ts", "point_no", f"inline(array({point_structs}))"
    )
    return unpivoted.filter("was_read").select(
        "estufa_id", "channel", "bucket_ts", "point_no", "valor"
    )


def tail_rows(frame: DataFrame, size: int = TAIL_ROWS) -> DataFrame:
    """Return the last ``size`` rows of each frame, numbered from oldest to newest."""
    full_window = _time_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.greatest(F.count("*").over(full_window) - size, F.lit(0))
    numbered = frame.withColumn(
        "row_no", (F.row_number().over(_time_ordered_window()) - offset).cast("int")
    )
    return numbered.filter("row_no > 0").select(
        "estufa_id", "bucket_ts", "row_no", *CHANNELS
    )


def irrigation_priority(
    alerts: DataFrame, greenhouses: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` driest greenhouses per crop among those with a low-moisture alert."""
    driest_first = Window.partitionBy("crop").orderBy(SOIL_CHANNEL, "estufa_id")
    low_moisture = attach_crop(alerts.filter("status = 'low'"), greenhouses)
    ranked = low_moisture.withColumn(
        "priority", F.row_number().over(driest_first)
    ).filter(F.col("priority") <= top_n)
    return ranked.select(
        "crop", "priority", "estufa_id", "nome", SOIL_CHANNEL, "bucket_ts"
    )


def compare_latest_views(
    snapshot: DataFrame,
    dashboard: DataFrame,
    complete: DataFrame,
    threshold: float = SOIL_THRESHOLD,
) -> DataFrame:
    """Compare current soil moisture across three views, each with one row per greenhouse."""

    def select_moisture(view: DataFrame, prefix: str) -> DataFrame:
        return view.select("estufa_id", F.col(SOIL_CHANNEL).alias(f"{prefix}_moisture"))

    joined = (
        select_moisture(snapshot, "snapshot")
        .join(select_moisture(dashboard, "dashboard"), "estufa_id", "left")
        .join(select_moisture(complete, "complete"), "estufa_id", "left")
    )
    non_null_values = F.array_compact(
        F.array("snapshot_moisture", "dashboard_moisture", "complete_moisture")
    )
    with_counts = joined.withColumns(
        {
            "n_views": F.size(non_null_values),
            "n_dry": F.size(F.filter(non_null_values, lambda value: value < threshold)),
        }
    )
    return with_counts.withColumn("disagree", F.expr("n_dry NOT IN (0, n_views)"))
