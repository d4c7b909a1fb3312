"""Queries that load, validate and maintain the store's tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coldframe.domain import RETENTION_DAYS
from coldframe.operators import integrity, loading
from coldframe.plans import alerts, registry, storage
from coldframe.queries.common import AS_OF, read_raw_input, create_scratch_store
from coldframe.sources.catalog import (
    GREENHOUSES,
    PREDICTIONS,
    READINGS,
    SENSOR_TYPES,
    SENSORS,
    STAGED_GREENHOUSES,
    STAGED_SENSORS,
    TableSpec,
)
from coldframe.sources.store import Store

CORE_TABLES = (GREENHOUSES, SENSOR_TYPES, SENSORS, READINGS, PREDICTIONS)


def _read_staged_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw_input(spark, data_dir, STAGED_GREENHOUSES), read_raw_input(
        spark, data_dir, STAGED_SENSORS
    )


def upsert_greenhouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged greenhouses and return the resulting table."""
    return registry.load_greenhouses(
        create_scratch_store(spark, data_dir),
        read_raw_input(spark, data_dir, STAGED_GREENHOUSES),
    ).table


def insert_new_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged sensors and return the registry with the inserted rows flagged."""
    store = create_scratch_store(spark, data_dir)
    existing_sensors = store.read(SENSORS).selectExpr("id", "FALSE AS inserted")
    sensors = registry.load_sensors(
        store, read_raw_input(spark, data_dir, STAGED_SENSORS)
    ).table
    flagged = sensors.join(existing_sensors, "id", "left").fillna({"inserted": True})
    return flagged.drop("data_ultima_calibracao", "parametros_calibracao")


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged greenhouses and sensors and return the load outcome of each row."""
    return registry.load_registry(
        create_scratch_store(spark, data_dir), *_read_staged_tables(spark, data_dir)
    )


def load_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the staged sensors to the registry schema, resolving type IDs and applying defaults."""
    sensor_types = Store(spark, data_dir).read(SENSOR_TYPES)
    return loading.conform_sensors(
        read_raw_input(spark, data_dir, STAGED_SENSORS), sensor_types
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column constraint violations in the staged rows."""
    greenhouses, sensors = _read_staged_tables(spark, data_dir)
    violations = integrity.check_columns(
        greenhouses, STAGED_GREENHOUSES.name, GREENHOUSES.fields, "seq"
    )
    return violations.unionByName(
        integrity.check_columns(
            sensors, STAGED_SENSORS.name, loading.STAGED_SENSOR_RULES, "seq"
        )
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key values that would be duplicated if the staged rows were appended as is."""
    store = Store(spark, data_dir)
    greenhouses, sensors = _read_staged_tables(spark, data_dir)
    return (
        integrity.check_unique(GREENHOUSES, store.read(GREENHOUSES), greenhouses)
        .unionByName(integrity.check_unique(SENSORS, store.read(SENSORS), sensors))
        .unionByName(integrity.check_unique(SENSOR_TYPES, store.read(SENSOR_TYPES)))
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, tables: Sequence[TableSpec] = CORE_TABLES
) -> DataFrame:
    """Find orphan rows in ``tables`` whose foreign key references a missing parent."""
    return integrity.check_foreign_keys(Store(spark, data_dir).present_tables(tables))


def check_restrict(
    spark: SparkSession, data_dir: str, tables: Sequence[TableSpec] = CORE_TABLES
) -> DataFrame:
    """Flag parent rows that can't be deleted or re-keyed because rows in ``tables`` reference them."""
    return integrity.check_restrict(Store(spark, data_dir).present_tables(tables))


def store_readings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the readings into daily partitions and return the daily totals of the copy."""
    source = Store(spark, data_dir).read(READINGS)
    return storage.compute_daily_totals(
        storage.copy_rows(create_scratch_store(spark, data_dir, READINGS), source)
    )


def expire_old_readings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Enforce the retention period and return the counts of removed and retained readings per sensor."""
    return storage.expire_readings(create_scratch_store(spark, data_dir), as_of, days)


def nightly_maintenance(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Log range and crop alerts, run nightly maintenance, and return daily backed-up, retained and removed counts."""
    store = create_scratch_store(spark, data_dir)
    alerts.raise_range_alerts(store)
    alerts.refresh_crop_alerts(store)
    alerts.log_crop_alerts(store)
    return storage.nightly_maintenance(store, store.location / "backups", as_of, days)
