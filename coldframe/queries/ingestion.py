"""Queries over incoming batches and text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldframe.operators import ingest
from coldframe.operators.registry import attach_greenhouse
from coldframe.plans import ingestion
from coldframe.plans.registry import load_sensors
from coldframe.queries.common import read_raw_input, create_scratch_store
from coldframe.sources.catalog import (
    BATCHES,
    READINGS,
    SENSORS,
    STAGED_SENSORS,
    TEXT_READINGS,
)
from coldframe.sources.store import Store

_READING = ["sensor_id", "valor", "timestamp_leitura"]


def _read_validated_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    sensors_df = Store(spark, data_dir).read(SENSORS)
    return ingest.validate_elements(
        ingest.parse_batches(read_raw_input(spark, data_dir, BATCHES)), sensors_df
    )


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid batch element with its first validation error."""
    return ingest.get_invalid_elements(_read_validated_elements(spark, data_dir))


def batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's validation result. Any invalid element rejects the whole batch."""
    summary_df = ingest.summarize_batch_validation(
        _read_validated_elements(spark, data_dir)
    )
    return summary_df.selectExpr(
        "batch_id", "verdict", "n_elements", "inseridos", "faults.reason AS reasons"
    )


def unregistered_sensor_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unregistered sensor codes sent by devices and the number of readings rejected because of each."""
    sensors_df = Store(spark, data_dir).read(SENSORS)
    return ingest.find_unregistered_codes(
        ingest.parse_batches(read_raw_input(spark, data_dir, BATCHES)), sensors_df
    )


def ingest_reading_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the batches and return the readings appended to the store."""
    result = ingestion.ingest_batches(
        create_scratch_store(spark, data_dir), read_raw_input(spark, data_dir, BATCHES)
    )
    return result.readings.select(
        "batch_id", "pos", "id", *_READING, "status_leitura", "raw_data", "created_at"
    )


def replay_rejected_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid batches, register the staged sensors and return the readings recovered by a replay."""
    store = create_scratch_store(spark, data_dir, READINGS)
    original_sensors_df = store.read(SENSORS)
    ingestion.quarantine_invalid_batches(
        store, read_raw_input(spark, data_dir, BATCHES)
    )
    load_sensors(store, read_raw_input(spark, data_dir, STAGED_SENSORS))
    recovered_df = attach_greenhouse(
        ingestion.replay_rejected_batches(store).readings, original_sensors_df
    )
    return recovered_df.selectExpr(
        "batch_id", "pos", *_READING, "estufa_id IS NULL AS new_sensor"
    )


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text export into typed columns."""
    return ingest.clean_lines(read_raw_input(spark, data_dir, TEXT_READINGS))


def import_text_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the text export and return the readings appended to the store."""
    lines_df = read_raw_input(spark, data_dir, TEXT_READINGS)
    result = ingestion.import_text_readings(
        create_scratch_store(spark, data_dir), lines_df, export=TEXT_READINGS.name
    )
    return result.readings.select("linha_id", "id", *_READING, "status_leitura")
