"""Lazily evaluated views over a store, used as inputs to jobs and queries."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from coldframe.domain import (
    CHANNELS,
    SOIL_CHANNEL,
    Grid,
    MonitorSettings,
    TrailingWindow,
)
from coldframe.operators import align, monitor
from coldframe.operators.registry import attach_channel, build_sensor_dimension
from coldframe.sources.catalog import (
    CHANNEL_MAP,
    READINGS,
    SENSOR_CHANNELS,
    SENSOR_TYPES,
    SENSORS,
)
from coldframe.sources.store import Store

log = logging.getLogger(__name__)


def read_sensor_dimension(store: Store) -> DataFrame:
    mappings = store.read_if_present(CHANNEL_MAP), store.read_if_present(
        SENSOR_CHANNELS
    )
    return build_sensor_dimension(
        store.read(SENSORS), store.read(SENSOR_TYPES), *mappings
    )


def warn_if_no_channels(store: Store) -> None:
    if read_sensor_dimension(store).filter("channel IS NOT NULL").isEmpty():
        log.warning(
            "no sensor feeds any of the channels %s, so nothing can be aligned or scored; map them",
            CHANNELS,
        )


def read_greenhouse_readings(store: Store, only: Sequence[str] = CHANNELS) -> DataFrame:
    """Return all readings for the channels in ``only``, with ``estufa_id`` and ``channel`` added."""
    return attach_channel(store.read(READINGS), read_sensor_dimension(store), only)


def prepare_readings_for_alignment(
    store: Store,
    readings: DataFrame,
    grid: Grid = Grid(),
    only: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Downsample readings to those needed for alignment and add ``estufa_id`` and ``channel``.

    Downsampling before the sensor dimension join reduces its input and avoids skew from high-volume sensors.
    """
    return attach_channel(
        align.downsample_readings(readings, grid),
        read_sensor_dimension(store),
        only,
        spread=(),
    )


def read_soil_series(store: Store) -> DataFrame:
    return align.build_soil_series(
        prepare_readings_for_alignment(store, store.read(READINGS), only=[SOIL_CHANNEL])
    )


def aligned(
    store: Store, window: TrailingWindow | None = None, grid: Grid = Grid()
) -> DataFrame:
    """Return aligned rows for the window or the full history. Values from before the window are not forward-filled."""
    readings = prepare_readings_for_alignment(store, store.read(READINGS, window), grid)
    return align.align(readings, grid, window.minutes if window else None)


def latest_snapshot(store: Store, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Return the latest value per greenhouse and channel, reducing to one row per sensor before the dimension join."""
    latest = align.get_latest_per_sensor(store.read(READINGS))
    return align.latest_snapshot(
        attach_channel(latest, read_sensor_dimension(store), channels, spread=()),
        channels,
    )


def read_monitor_frame(
    store: Store, settings: MonitorSettings, grid: Grid = Grid()
) -> DataFrame:
    return monitor.build_monitor_frame(
        store.read(READINGS, settings.widest),
        read_sensor_dimension(store),
        settings.windows,
        grid,
    )


def read_all_sensor_cells(store: Store, settings: MonitorSettings) -> DataFrame:
    return monitor.align_all_sensors(
        store.read(READINGS, settings.widest),
        read_sensor_dimension(store),
        settings.windows,
    )
