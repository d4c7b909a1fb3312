"""Device control logic over raw ADC samples: calibration, per-cycle averaging, control rules and payload encoding."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldframe.domain import CHANNELS, PAYLOAD_UNITS, ControlLimits
from coldframe.functions.calibration import CALIBRATION_CURVES, is_valid_count
from coldframe.functions.timestamps import HOUR, seconds_between
from coldframe.operators.joins import lookup_join
from coldframe.operators.sequences import aggregate_runs, slice_by_time

CYCLE_KEY = ["estufa_id", "cycle_ts"]
CYCLE_SECONDS = 5
VENT_OPEN_DEGREES = 90

# Number of samples per cycle used for each channel, starting from sample_no 0.
SAMPLES_PER_CHANNEL = {
    "temp_ar": 5,
    "umid_ar": 5,
    "temp_solo": 10,
    "umid_solo": 1,
    "luz": 1,
    "co2": 1,
}
SLOTS = {
    channel: [f"{channel}_{sample_no}" for sample_no in range(n_samples)]
    for channel, n_samples in SAMPLES_PER_CHANNEL.items()
}
SLOT_COLUMNS = [slot for slots in SLOTS.values() for slot in slots]


def _calibrate_channel(channel: str) -> Column:
    return CALIBRATION_CURVES[channel](F.col(f"adc_{channel}"))


def calibrate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples and convert them to physical units, including those with invalid ADC counts."""
    return samples.distinct().select(
        *CYCLE_KEY,
        "sample_no",
        *[_calibrate_channel(name).alias(name) for name in CHANNELS],
    )


def pivot_cycle_samples(samples: DataFrame) -> DataFrame:
    """Pivot calibrated samples to one row per cycle and one column per slot, null if missing or invalid.

    Duplicate samples map to the same slot, so a single aggregation both deduplicates and pivots, and partial rows of a
    cycle can be merged with ``max``. The air sensors are validated as a pair; single-sample channels are not validated.
    """
    air_valid = is_valid_count(F.col("adc_temp_ar")) & is_valid_count(
        F.col("adc_umid_ar")
    )
    validity = {
        "temp_ar": air_valid,
        "umid_ar": air_valid,
        "temp_solo": is_valid_count(F.col("adc_temp_solo")),
    }
    calibrated = samples.withColumns(
        {
            name: F.when(validity.get(name, F.lit(True)), _calibrate_channel(name))
            for name in CHANNELS
        }
    )
    slot_aggs = [
        F.expr(f"max(if(sample_no = {sample_no}, {channel}, NULL)) AS {slot}")
        for channel, slots in SLOTS.items()
        for sample_no, slot in enumerate(slots)
    ]
    return calibrated.groupBy(*CYCLE_KEY).agg(*slot_aggs)


def average_slots(cycles: DataFrame) -> DataFrame:
    """Add each channel's mean over its non-null slots, and flag whether the air and soil sensors had a valid sample."""

    def mean(slots: list[str]) -> Column:
        sum_sql = " + ".join(f"coalesce({slot}, 0)" for slot in slots)
        count_sql = " + ".join(f"int({slot} IS NOT NULL)" for slot in slots)
        return F.expr(f"try_divide({sum_sql}, {count_sql})")

    averaged = cycles.withColumns(
        {channel: mean(slots) for channel, slots in SLOTS.items()}
    )
    return averaged.withColumns(
        {"air_ok": F.isnotnull("temp_ar"), "soil_ok": F.isnotnull("temp_solo")}
    )


def assemble_cycles(samples: DataFrame) -> DataFrame:
    """Return (estufa_id, cycle_ts, six channels, air_ok, soil_ok). Samples are calibrated before averaging."""
    return average_slots(pivot_cycle_samples(samples)).drop(*SLOT_COLUMNS)


def _is_healthy() -> Column:
    return F.col("air_ok") & F.col("soil_ok")


def attach_permit(cycles: DataFrame, permits: DataFrame | None) -> DataFrame:
    """Add ``permitted``, true unless explicitly denied: a failed or missing lookup must not dry out a crop."""
    if permits is None:
        return cycles.withColumn("permitted", F.lit(True))
    denied = (
        permits.filter("NOT pode_irrigar")
        .select(*CYCLE_KEY)
        .distinct()
        .withColumn("permitted", F.lit(False))
    )
    return cycles.join(denied, CYCLE_KEY, "left").fillna({"permitted": True})


def apply_control_rules(
    cycles: DataFrame,
    permits: DataFrame | None = None,
    limits: ControlLimits = ControlLimits(),
) -> DataFrame:
    """Add each cycle's vent, irrigation and publishing decisions. Null values never trigger a rule."""

    def any_true(*conditions: Column) -> Column:
        return F.coalesce(reduce(operator.or_, conditions), F.lit(False))

    vent_open = any_true(
        F.col("temp_ar") > limits.vent_temperature, F.col("co2") > limits.vent_co2
    )
    is_dry = any_true(F.col("umid_solo") < limits.dry_moisture)
    return attach_permit(cycles, permits).withColumns(
        {
            "vent_open": vent_open,
            "vent_angle": F.when(vent_open, VENT_OPEN_DEGREES).otherwise(0),
            "dry": is_dry,
            "published": _is_healthy(),
            "irrigate": is_dry & F.col("permitted") & _is_healthy(),
        }
    )


def encode_batches(cycles: DataFrame, sensors: DataFrame) -> DataFrame:
    """Serialize each healthy cycle as a JSON ingestion batch (estufa_id, received_at, body), received at cycle time.

    Each channel uses the code of the greenhouse's sensor with the lowest ID for that channel, or null if there is none.
    """
    sensor_codes = sensors.groupBy("estufa_id").agg(
        *[
            F.expr(
                f"min_by(codigo_sensor, if(channel = '{name}', sensor_id, NULL)) AS {name}_code"
            )
            for name in CHANNELS
        ]
    )
    elements = [
        F.struct(
            F.col(f"{channel}_code").alias("codigo_sensor"),
            F.col(channel).alias("valor"),
            F.struct(F.lit(PAYLOAD_UNITS[channel]).alias("unit")).alias("raw_data"),
        )
        for channel in CHANNELS
    ]
    body = F.to_json(F.array(*elements), {"ignoreNullFields": "false"})
    cycles_with_codes = lookup_join(
        cycles.filter(_is_healthy()),
        sensor_codes,
        "estufa_id",
        "left",
        spread=["cycle_ts"],
    )
    return cycles_with_codes.select(
        "estufa_id", F.col("cycle_ts").alias("received_at"), body.alias("body")
    )


def decode_batches(batches: DataFrame) -> DataFrame:
    """Parse the output of ``encode_batches`` into one row per cycle and element."""
    elements = F.from_json(
        "body",
        "array<struct<codigo_sensor:string,valor:double,raw_data:struct<unit:string>>>",
    )
    return batches.select(
        "estufa_id", "received_at", F.posexplode(elements).alias("pos", "sent")
    ).selectExpr(
        "estufa_id",
        "received_at AS cycle_ts",
        "pos",
        "sent.codigo_sensor",
        "sent.valor",
        "sent.raw_data.unit",
    )


def actuator_runs(decisions: DataFrame, cuts: Sequence[float] = ()) -> DataFrame:
    """Return each continuous pump-on or vent-open run. One missing cycle is tolerated; a longer gap ends the run.

    ``cuts`` are the ``quantile_cuts`` of the cycle timestamps; they only affect partition balance.
    """
    states = decisions.selectExpr(
        *CYCLE_KEY,
        "stack(2, 'pump', irrigate, 'vent', vent_open) AS (actuator, active)",
    )
    sliced = slice_by_time(states, "cycle_ts", HOUR, cuts)
    runs = aggregate_runs(
        sliced,
        ["estufa_id", "actuator"],
        "cycle_ts",
        "active",
        max_gap_seconds=2 * CYCLE_SECONDS,
    )
    return runs.filter("active").select(
        "estufa_id",
        "actuator",
        "started_at",
        F.col("last_at").alias("last_cycle_ts"),
        F.col("n_rows").alias("n_cycles"),
        (seconds_between("started_at", "last_at") + CYCLE_SECONDS).alias(
            "duration_seconds"
        ),
    )
