"""Queries over raw ADC samples."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coldframe.domain import MonitorSettings
from coldframe.operators import control
from coldframe.operators.sequences import quantile_cuts
from coldframe.plans import device
from coldframe.queries.common import (
    AS_OF,
    read_optional_permits,
    read_raw_input,
    create_scratch_store,
)
from coldframe.sources.catalog import READINGS, SAMPLES


def calibrate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw ADC counts to physical units."""
    return control.calibrate_samples(read_raw_input(spark, data_dir, SAMPLES))


def assemble_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate samples into six channel values and two health flags per control cycle."""
    return control.assemble_cycles(read_raw_input(spark, data_dir, SAMPLES))


def device_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the vent, irrigation and publishing decisions for each cycle."""
    samples_df = read_raw_input(spark, data_dir, SAMPLES)
    decisions_df = device.run_control(
        create_scratch_store(spark, data_dir),
        samples_df,
        read_optional_permits(spark, data_dir),
    )
    return decisions_df.select(
        *control.CYCLE_KEY, *[field.name for field in device.DECISION_FIELDS]
    )


def actuator_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action log, with one row per continuous period of a running pump or an open vent."""
    samples_df = read_raw_input(spark, data_dir, SAMPLES)
    decisions_df = control.apply_control_rules(
        control.assemble_cycles(samples_df), read_optional_permits(spark, data_dir)
    )
    return control.actuator_runs(decisions_df, quantile_cuts(samples_df, "cycle_ts"))


def device_publish_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish healthy cycles as JSON batches, then read the batches back and return their elements."""
    samples_df = read_raw_input(spark, data_dir, SAMPLES)
    return control.decode_batches(
        device.publish_samples(create_scratch_store(spark, data_dir), samples_df)
    )


def samples_to_soil_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Batch the samples, ingest them into an empty readings table and return each greenhouse's soil alert status."""
    store = create_scratch_store(spark, data_dir, READINGS)
    return device.samples_to_soil_alerts(
        store, read_raw_input(spark, data_dir, SAMPLES), MonitorSettings(as_of)
    )
