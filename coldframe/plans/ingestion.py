"""Ingest readings from device batches and text exports, and replay rejected batches."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldframe.operators.ingest import (
    summarize_batch_validation,
    validate_elements,
    validate_lines,
    parse_batches,
    with_accepted_flag,
)
from coldframe.operators.joins import prefilter
from coldframe.plans.writes import insert, unseen
from coldframe.session import run_concurrently
from coldframe.sources.catalog import (
    BATCHES,
    READINGS,
    SENSORS,
    TEXT_READINGS,
    TableSpec,
    fields,
)
from coldframe.sources.scratch import materialize
from coldframe.sources.store import Store

log = logging.getLogger(__name__)

BATCH_KEY = ["batch_id", "received_at"]

ACCEPTED_BATCHES = TableSpec(
    "accepted_batches",
    fields(batch_id="bigint", received_at="timestamp", inseridos="bigint"),
    day_of="received_at",
)
REJECTED_BATCHES = TableSpec(
    "rejected_batches",
    BATCHES.fields
    + fields(
        verdict="string",
        faults="array<struct<pos:int,codigo_sensor:string,reason:string>>",
    ),
    day_of="received_at",
)
REJECTED_LINES = TableSpec(
    "rejected_lines", TEXT_READINGS.fields + fields(export="string", reason="string")
)


@dataclass(frozen=True)
class IngestResult:
    """The readings appended by one run and their row count."""

    readings: DataFrame
    inserted: int


def ingest_batches(store: Store, batches: DataFrame) -> IngestResult:
    """Append the readings of valid batches and quarantine invalid batches in full, with all their validation errors.

    Previously accepted batches are skipped and previously rejected ones are not quarantined twice, so the job is safe
    to rerun after a failure or on overlapping input.
    """
    new_batches, validated = _validate_new_batches(store, batches)
    quarantine = store.table(REJECTED_BATCHES)
    result, _ = run_concurrently(
        store.spark,
        lambda: _append_accepted(store, validated),
        lambda: quarantine.append(
            _get_rejected_batches(unseen(new_batches, quarantine, BATCH_KEY), validated)
        ),
    )
    return result


def quarantine_invalid_batches(store: Store, batches: DataFrame) -> DataFrame:
    """Quarantine invalid batches without ingesting the valid ones, and return the newly quarantined batches."""
    quarantine = store.table(REJECTED_BATCHES)
    new_batches = unseen(batches, quarantine, BATCH_KEY)
    invalid = validate_elements(parse_batches(new_batches), store.read(SENSORS)).filter(
        "reason IS NOT NULL"
    )
    return quarantine.append(_get_rejected_batches(new_batches, materialize(invalid)))


def replay_rejected_batches(store: Store) -> IngestResult:
    """Revalidate quarantined batches against the current registry and ingest the valid ones as originally received."""
    quarantine = store.table(REJECTED_BATCHES)
    pending_batches, validated = _validate_new_batches(
        store, quarantine.read().select(*BATCHES.columns)
    )
    result = _append_accepted(store, validated)
    quarantine.replace(_get_rejected_batches(pending_batches, validated))
    return result


def _validate_new_batches(
    store: Store, batches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the batches that have not been accepted yet and the validation results for their elements."""
    _record_accepted_batches(store)
    new_batches = unseen(batches, store.table(ACCEPTED_BATCHES), BATCH_KEY)
    validated = validate_elements(
        parse_batches(new_batches, keep_raw_data=True), store.read(SENSORS)
    )
    return new_batches, materialize(with_accepted_flag(validated))


def _get_rejected_batches(batches: DataFrame, validated: DataFrame) -> DataFrame:
    invalid = validated.filter("reason IS NOT NULL")
    summary = summarize_batch_validation(invalid).select(
        "batch_id", "verdict", "faults"
    )
    return (
        prefilter(batches, invalid, ["batch_id"])
        .dropDuplicates(["batch_id"])
        .join(summary, "batch_id")
    )


def _append_accepted(store: Store, validated: DataFrame) -> IngestResult:
    accepted = validated.filter("accepted").withColumn(
        "created_at", F.col("received_at")
    )
    result = IngestResult(
        *insert(accepted, store.table(READINGS), order=["batch_id", "pos"])
    )
    _record_accepted_batches(store)
    log.info("inserted %d readings", result.inserted)
    return result


def _record_accepted_batches(store: Store) -> None:
    """Sync the accepted-batches table with the readings table, recording each batch's inserted row count.

    The readings are the source of truth, but their timestamps are unrelated to batch arrival time, so looking up a
    batch there would require a full scan. Each accepted-batches commit stores the last readings commit it covers as a
    high-water mark, so the next run recovers from a failure between the two writes.
    """
    readings = store.table(READINGS)
    accepted = store.table(ACCEPTED_BATCHES)
    new_rows = readings.read_after(accepted.version().mark or 0)
    if new_rows is not None:
        by_batch = new_rows.filter("batch_id IS NOT NULL").groupBy(
            "batch_id", F.col("created_at").alias("received_at")
        )
        batch_counts = by_batch.agg(F.count("*").alias("inseridos"))
        accepted.append(
            unseen(batch_counts, accepted, BATCH_KEY), mark=readings.version().number
        )


def import_text_readings(store: Store, lines: DataFrame, export: str) -> IngestResult:
    """Append the valid lines of a text export, assigning ids in line order, and quarantine the rest with a reason.

    ``export`` is the export's name. Lines are deduplicated against earlier imports by export name, line number and
    content, so the job is idempotent and a name can be reused for a new export.
    """
    readings = store.table(READINGS)
    quarantine = store.table(REJECTED_LINES)
    validated = materialize(validate_lines(lines, store.read(SENSORS))).withColumn(
        "export", F.lit(export)
    )

    def import_valid_lines() -> IngestResult:
        dedup_key = ["export", "linha_id", "sensor_id", "valor", "timestamp_leitura"]
        new_lines = materialize(
            unseen(validated.filter("reason IS NULL"), readings, dedup_key)
        )
        return IngestResult(*insert(new_lines, readings, order=["linha_id"]))

    invalid = validated.filter("reason IS NOT NULL").select(
        "linha_id", "as_written.*", "export", "reason"
    )
    existing = quarantine.read_or_empty().filter(F.col("export") == export)
    result, _ = run_concurrently(
        store.spark,
        import_valid_lines,
        lambda: quarantine.append(invalid.subtract(existing)),
    )
    log.info("imported %d readings from %s", result.inserted, export)
    return result
