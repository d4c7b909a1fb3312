"""Jobs that process raw ADC samples: control decisions, batch publishing and the end-to-end soil alert pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldframe.domain import CHANNELS, SOIL_CHANNEL, ControlLimits, MonitorSettings
from coldframe.functions.timestamps import utc_date
from coldframe.operators.control import (
    CYCLE_KEY,
    SLOT_COLUMNS,
    assemble_cycles,
    average_slots,
    pivot_cycle_samples,
    apply_control_rules,
    encode_batches,
)
from coldframe.operators.monitor import soil_alert
from coldframe.plans import views
from coldframe.plans.ingestion import BATCH_KEY, ingest_batches
from coldframe.plans.writes import (
    get_days_and_time_filter,
    insert_unordered,
    merge_with_stored,
    unseen,
)
from coldframe.sources.catalog import BATCHES, READINGS, TableSpec, fields
from coldframe.sources.scratch import materialize
from coldframe.sources.store import Store
from coldframe.sources.table import get_distinct_days

DECISION_FIELDS = fields(
    air_ok="boolean",
    soil_ok="boolean",
    vent_open="boolean",
    vent_angle="int",
    dry="boolean",
    permitted="boolean",
    published="boolean",
    irrigate="boolean",
)
DECISIONS = TableSpec(
    "control_decisions",
    fields(
        estufa_id="bigint", cycle_ts="timestamp", **dict.fromkeys(CHANNELS, "double")
    )
    + DECISION_FIELDS,
    extras=fields(**dict.fromkeys(SLOT_COLUMNS, "double")),
    key=tuple(CYCLE_KEY),
    day_of="cycle_ts",
)
PUBLISHED_BATCHES = TableSpec(
    "published_batches",
    BATCHES.fields + fields(estufa_id="bigint"),
    day_of="received_at",
)
DEVICE_ALERTS = TableSpec("device_soil_alerts")


def run_control(
    store: Store,
    samples: DataFrame,
    permits: DataFrame | None = None,
    limits: ControlLimits = ControlLimits(),
    spec: TableSpec = DECISIONS,
) -> DataFrame:
    """Apply the control rules to each cycle and upsert the decisions. Without permits, irrigation is always allowed.

    Previously processed cycles are recomputed from their stored and new samples combined.
    """
    table = store.table(spec)
    if permits is not None:
        permits = permits.filter(get_days_and_time_filter(samples, "cycle_ts")[1])
    cycles = average_slots(merge_with_stored(pivot_cycle_samples(samples), table))
    return table.upsert(apply_control_rules(cycles, permits, limits)).drop(
        *SLOT_COLUMNS
    )


def publish_samples(store: Store, samples: DataFrame) -> DataFrame:
    """Write a JSON batch with a new ``batch_id`` for each healthy, unpublished cycle and return those batches."""
    return _publish_cycles(store, assemble_cycles(samples))


def _publish_cycles(store: Store, cycles: DataFrame) -> DataFrame:
    outbox = store.table(PUBLISHED_BATCHES)
    dedup_key = ["received_at", "estufa_id"]
    new_batches = unseen(
        encode_batches(cycles, views.read_sensor_dimension(store)), outbox, dedup_key
    )
    published, _ = insert_unordered(
        materialize(new_batches), outbox, dedup_key, column="batch_id"
    )
    return published


def samples_to_soil_alerts(
    store: Store, samples: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Publish the samples' cycles, ingest the published batches and compute soil alerts from the store.

    Returns each greenhouse's cycle count per stage and its alert. Every stage is idempotent, so the pipeline is safe
    to rerun after a failure.
    """
    cycles = materialize(assemble_cycles(samples))
    days = get_distinct_days(cycles, utc_date("cycle_ts"))
    _publish_cycles(store, cycles)
    published = store.table(PUBLISHED_BATCHES).read(days)
    ingest_batches(store, published.select(*BATCHES.columns))

    ingested = store.table(READINGS).read(days).filter("batch_id IS NOT NULL")
    ingested = ingested.groupBy(
        "batch_id", F.col("created_at").alias("received_at")
    ).count()
    batch_status = published.join(ingested, BATCH_KEY, "left").withColumnRenamed(
        "received_at", "cycle_ts"
    )
    cycle_status = cycles.join(batch_status, CYCLE_KEY, "left")
    counts = cycle_status.groupBy("estufa_id").agg(
        F.count("*").alias("n_cycles"),
        F.count("batch_id").alias("n_published"),
        F.count("count").alias("n_accepted"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_readings"),
    )
    alerts = soil_alert(views.read_monitor_frame(store, settings), settings.threshold)
    alerts = alerts.select("estufa_id", "bucket_ts", SOIL_CHANNEL, "status")
    return store.table(DEVICE_ALERTS).replace(counts.join(alerts, "estufa_id", "left"))
