"""Load the registry tables: greenhouses first, then their sensors.

Each table is overwritten in a single commit and loads are idempotent, so they are safe to rerun after a failure at any
point.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldframe.domain import CHANNELS
from coldframe.operators.loading import LoadResult, insert_sensors, upsert_greenhouses
from coldframe.session import run_concurrently
from coldframe.sources.catalog import (
    GREENHOUSES,
    SENSOR_CHANNELS,
    SENSOR_TYPES,
    SENSORS,
    TableSpec,
)
from coldframe.sources.store import Store

REJECTED_GREENHOUSES = TableSpec("greenhouses_set_aside")
REJECTED_SENSORS = TableSpec("sensors_set_aside")


def _commit_load(
    store: Store, result: LoadResult, target: TableSpec, quarantine: TableSpec
) -> LoadResult:
    table, _ = run_concurrently(
        store.spark,
        lambda: store.table(target).replace(result.table),
        lambda: store.table(quarantine).replace(
            result.outcomes.filter("outcome IN ('refused', 'skipped')")
        ),
    )
    return LoadResult(
        table,
        result.outcomes.select(
            F.lit(target.name).alias("target"), "seq", "id", "outcome"
        ),
    )


def load_greenhouses(store: Store, staged: DataFrame) -> LoadResult:
    """Upsert the staged greenhouses and quarantine rejected rows with their rejection reasons."""
    result = upsert_greenhouses(store.table(GREENHOUSES).read_or_empty(), staged)
    return _commit_load(store, result, GREENHOUSES, REJECTED_GREENHOUSES)


def load_sensors(store: Store, staged: DataFrame) -> LoadResult:
    """Insert the staged sensors and quarantine rejected and skipped rows."""
    existing = store.table(SENSORS).read_or_empty()
    result = insert_sensors(
        existing, staged, store.read(SENSOR_TYPES), store.read(GREENHOUSES)
    )
    return _commit_load(store, result, SENSORS, REJECTED_SENSORS)


def load_registry(
    store: Store, staged_greenhouses: DataFrame, staged_sensors: DataFrame
) -> DataFrame:
    """Load greenhouses, then sensors, and return (target, seq, id, outcome) for every staged row."""
    greenhouse_result = load_greenhouses(store, staged_greenhouses)
    return greenhouse_result.outcomes.unionByName(
        load_sensors(store, staged_sensors).outcomes
    )


def map_channels(
    store: Store,
    by_id: Mapping[int, str] | None = None,
    by_code: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the per-sensor channel mappings, which override the sensor type in all later jobs on this store."""
    rows = [(sensor_id, None, channel) for sensor_id, channel in (by_id or {}).items()]
    rows += [(None, code, channel) for code, channel in (by_code or {}).items()]
    if unknown := {channel for *_, channel in rows}.difference(CHANNELS):
        raise ValueError(
            f"unknown channels {unknown}; choose from {', '.join(CHANNELS)}"
        )
    store.table(SENSOR_CHANNELS).replace(
        store.spark.createDataFrame(rows, SENSOR_CHANNELS.ddl)
    )
