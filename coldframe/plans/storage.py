"""Store maintenance: import, export, backup and data retention."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldframe.domain import RETENTION_DAYS
from coldframe.functions.timestamps import utc_date
from coldframe.plans.writes import unseen
from coldframe.session import run_concurrently
from coldframe.sources.catalog import ALERTS, CONTROL_ACTIONS, READINGS, TableSpec
from coldframe.sources.files import Location
from coldframe.sources.jdbc import Database
from coldframe.sources.scratch import materialize
from coldframe.sources.store import Store


def copy_rows(store: Store, source: DataFrame, spec: TableSpec = READINGS) -> DataFrame:
    """Append source rows whose ids are not yet in the store, in a single commit, and return the full table."""
    table = store.table(spec)
    table.append_copy(unseen(source, table, ["id"]))
    return table.read()


def export_rows(store: Store, database: Database, spec: TableSpec = READINGS) -> None:
    """Export rows whose ids are not yet in the database. Rerunning resumes an interrupted export."""
    exported_ids = database.read(store.spark, spec).select("id")
    database.append(
        materialize(store.read(spec).join(exported_ids, "id", "left_anti")), spec
    )


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Compute control totals per measurement date, used to reconcile a copy of the readings with its source."""
    return readings.groupBy(utc_date("timestamp_leitura").alias("reading_date")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum("valor").alias("sum_valor"),
        F.count("raw_data").alias("n_raw_data"),
    )


def find_unreconciled_days(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the source's daily totals that differ from the target's, ignoring target ids absent from the source."""
    return compute_daily_totals(source).subtract(
        compute_daily_totals(target.join(source, "id", "left_semi"))
    )


def _retention_cutoff(as_of: datetime, days: int) -> datetime:
    if days <= 0:
        raise ValueError(f"readings must be kept for at least a day, got {days}")
    return as_of.astimezone(timezone.utc) - timedelta(days=days)


def _expire_alerts(store: Store, cutoff: datetime) -> None:
    readings = store.table(READINGS)
    alerts = store.table(ALERTS)
    candidate_days = [
        day for day in readings.days() if day <= cutoff.date().isoformat()
    ]
    expired_readings = (
        readings.read(candidate_days)
        .filter(F.col("timestamp_leitura") < cutoff)
        .selectExpr("id AS leitura_id")
    )
    expired_alerts = materialize(
        alerts.read().join(expired_readings, "leitura_id", "left_semi").select("id")
    )
    if expired_alerts.isEmpty():
        return
    if (
        not store.table(CONTROL_ACTIONS)
        .read_or_empty()
        .join(expired_alerts.toDF("alerta_id"), "alerta_id")
        .isEmpty()
    ):
        raise ValueError(
            f"{CONTROL_ACTIONS.name} refers to alerts that would expire; nothing was removed"
        )
    alerts.replace(alerts.read().join(expired_alerts, "id", "left_anti"))


def expire_readings(
    store: Store, as_of: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Delete readings measured more than ``days`` before ``as_of`` and return deleted and retained counts per sensor.

    Their alerts are deleted first, so an interrupted run never leaves orphaned alerts.
    """
    cutoff = _retention_cutoff(as_of, days)
    table = store.table(READINGS)
    snapshot = table.read()
    if store.table(ALERTS).exists():
        _expire_alerts(store, cutoff)
    table.drop_before(cutoff)
    retained_ts = F.when(
        F.col("timestamp_leitura") >= cutoff, F.col("timestamp_leitura")
    )
    return snapshot.groupBy("sensor_id").agg(
        (F.count("*") - F.count(retained_ts)).alias("n_removed"),
        F.count(retained_ts).alias("n_kept"),
        F.min(retained_ts).alias("oldest_kept"),
    )


def get_backup_store(backup_root: Location, as_of: datetime) -> Store:
    """Return the backup under ``backup_root`` for the maintenance run at ``as_of``, as a regular ``Store``."""
    return Store(
        backup_root.spark,
        (backup_root / f"{as_of.astimezone(timezone.utc):%Y%m%dT%H%M%SZ}").path,
    )


def nightly_maintenance(
    store: Store, backup_root: Location, as_of: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Back up readings and alerts, then delete expired rows, and return a summary per table and day.

    Rerunning with the same ``as_of`` appends missing rows to that backup and never deletes from it.
    """
    _retention_cutoff(as_of, days)
    backup = get_backup_store(backup_root, as_of)
    sources = {
        READINGS: store.read(READINGS),
        ALERTS: store.table(ALERTS).read_or_empty(),
    }
    run_concurrently(
        store.spark,
        *[partial(copy_rows, backup, df, spec) for spec, df in sources.items()],
    )
    expire_readings(store, as_of, days)

    def summarize(spec: TableSpec, time_col: str, value_col: str) -> DataFrame:
        day = utc_date(time_col).alias("reading_date")
        total = F.sum(F.col(value_col).cast("decimal(18,4)")).alias("sum_valor")
        backup_totals = (
            backup.read(spec).groupBy(day).agg(F.count("*").alias("n_backed_up"), total)
        )
        retained_counts = (
            store.table(spec)
            .read_or_empty()
            .groupBy(day)
            .agg(F.count("*").alias("n_kept"))
        )
        summary = backup_totals.join(retained_counts, "reading_date", "left").fillna(
            {"n_kept": 0}
        )
        return summary.selectExpr(
            f"'{spec.name}' AS table_name", "*", "n_backed_up - n_kept AS n_removed"
        )

    return summarize(READINGS, "timestamp_leitura", "valor").union(
        summarize(ALERTS, "timestamp_alerta", "valor_lido")
    )


def restore(store: Store, backup: Store) -> None:
    """Overwrite the readings and alerts from a backup. Writes are ordered so that alerts are never orphaned."""
    readings = backup.read(READINGS)
    alerts = backup.read(ALERTS)
    store.table(ALERTS).replace(alerts.limit(0))
    store.table(READINGS).replace(readings)
    store.table(ALERTS).replace(alerts)
