"""Jobs that maintain the alert tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldframe.domain import ALERTS_PER_HOUR
from coldframe.operators.alerts import (
    build_crop_range_alerts,
    range_alerts,
    with_suppression,
)
from coldframe.plans.writes import insert
from coldframe.sources.catalog import (
    ALERTS,
    CROP_RANGES,
    GREENHOUSES,
    READINGS,
    SENSOR_TYPES,
    SENSORS,
    TableSpec,
)
from coldframe.sources.scratch import materialize
from coldframe.sources.store import Store

log = logging.getLogger(__name__)

OUT_OF_RANGE = "out_of_range"
OUT_OF_CROP_RANGE = "out_of_crop_range"
CROP_ALERTS = TableSpec("crop_alerts")


def raise_range_alerts(store: Store, max_per_hour: int = ALERTS_PER_HOUR) -> DataFrame:
    """Log at most one alert per out-of-range reading, subject to the hourly rate limit; return the new alerts."""
    table = store.table(ALERTS)
    existing = (
        table.read().filter(F.col("tipo_alerta") == OUT_OF_RANGE)
        if table.exists()
        else None
    )
    alerts = range_alerts(
        store.read(READINGS),
        store.read(SENSORS),
        store.read(SENSOR_TYPES),
        existing,
        max_per_hour,
    )
    new_alerts = materialize(alerts).withColumns(
        {
            "tipo_alerta": F.lit(OUT_OF_RANGE),
            "severidade": F.lit("warning"),
            "mensagem": F.format_string(
                "%s is %s the range of sensor %s", "valor_lido", "side", "sensor_id"
            ),
        }
    )
    inserted, count = insert(new_alerts, table, order=["leitura_id"])
    log.info("raised %d alerts", count)
    return inserted


def refresh_crop_alerts(store: Store, max_per_hour: int = ALERTS_PER_HOUR) -> DataFrame:
    """Rebuild the table of open and resolved crop alerts using the store's crop ranges.

    A full refresh is needed because a late reading or a changed range may split or merge earlier alerts, or change
    their severity.
    """
    alerts = build_crop_range_alerts(
        *map(store.read, (READINGS, SENSORS, GREENHOUSES, CROP_RANGES))
    )
    return store.table(CROP_ALERTS).replace(
        with_suppression(materialize(alerts), max_per_hour)
    )


def log_crop_alerts(store: Store) -> DataFrame:
    """Append the current state of unsuppressed crop alerts not yet in the alert log; return the new entries."""
    table = store.table(ALERTS)
    existing = table.read_or_empty().filter(F.col("tipo_alerta") == OUT_OF_CROP_RANGE)
    new_alerts = materialize(
        store.read(CROP_ALERTS)
        .filter("NOT suppressed")
        .join(existing, "leitura_id", "left_anti")
    )
    message = F.format_string(
        "%s is %s the ideal range of %s", "valor_lido", "side", "crop"
    )
    inserted, count = insert(
        new_alerts.withColumns(
            {"tipo_alerta": F.lit(OUT_OF_CROP_RANGE), "mensagem": message}
        ),
        table,
        ["leitura_id"],
    )
    log.info("logged %d crop alerts", count)
    return inserted
