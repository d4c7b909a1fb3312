"""Data quality metrics: duplicates from retries, outages, clock skew, late arrivals and forward-fill usage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from coldframe.domain import CHANNELS, READING_INTERVAL_SECONDS, Grid, TrailingWindow
from coldframe.functions.timestamps import HOUR, period_number, seconds_between
from coldframe.operators.align import forward_fill_history
from coldframe.operators.history import QUANTILE_ACCURACY
from coldframe.operators.joins import lookup_join, prefilter
from coldframe.operators.registry import attach_greenhouse
from coldframe.operators.sequences import SLICE, apply_with_lookback
from coldframe.sources.scratch import materialize

OUTAGE_INTERVALS = 10

# HyperLogLog distinct counts use 2**14 registers, for a standard error under 1%.
_SKETCH_BITS = 14
_SPELLS_PER_SLICE = 4096


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Report each duplicated (sensor, timestamp) key, the record that alignment keeps, and the spread of its values.

    A distinct count over every key would shuffle all readings twice. It is only needed for keys with three or more rows
    and conflicting values; otherwise the spread shows whether there are one or two distinct values.
    """
    key_cols = ["sensor_id", "timestamp_leitura"]
    key_stats = readings.groupBy(*key_cols).agg(
        F.count("*").alias("n_rows"),
        F.max("id").alias("kept_id"),
        F.max_by("valor", "id").alias("kept_valor"),
        (F.max("valor") - F.min("valor")).alias("spread"),
    )
    duplicates = materialize(key_stats.filter("n_rows > 1"))
    ambiguous_keys = duplicates.filter("n_rows > 2 AND spread > 0")
    conflicting = prefilter(readings, ambiguous_keys, key_cols).join(
        ambiguous_keys.select(*key_cols), key_cols
    )
    distinct_counts = conflicting.groupBy(*key_cols).agg(
        F.count_distinct("valor").alias("n_values")
    )
    return duplicates.join(distinct_counts, key_cols, "left").selectExpr(
        *key_cols,
        "n_rows",
        "nvl(n_values, if(spread = 0, 1, 2)) AS n_values",
        "kept_id",
        "kept_valor",
        "spread",
    )


def data_freshness(
    readings: DataFrame, sensors: DataFrame, greenhouses: DataFrame, as_of: datetime
) -> DataFrame:
    """Report each greenhouse's latest timestamp, its age, the future-dated count and the store's latest timestamp."""
    per_sensor = readings.groupBy("sensor_id").agg(
        F.max("timestamp_leitura").alias("newest_ts"),
        F.count_if(F.col("timestamp_leitura") > as_of).alias("n_future"),
    )
    per_sensor = materialize(per_sensor)
    per_greenhouse = (
        attach_greenhouse(per_sensor, sensors, "inner", spread=())
        .groupBy("estufa_id")
        .agg(F.max("newest_ts").alias("newest_ts"), F.sum("n_future").alias("n_future"))
    )
    all_greenhouses = greenhouses.selectExpr("id AS estufa_id").join(
        per_greenhouse, "estufa_id", "left"
    )
    return all_greenhouses.fillna({"n_future": 0}).select(
        "estufa_id",
        F.lit(as_of).alias("as_of"),
        "newest_ts",
        seconds_between("newest_ts", F.lit(as_of)).alias("age_seconds"),
        "n_future",
        per_sensor.select(F.max("newest_ts")).scalar().alias("store_newest_ts"),
    )


def channel_coverage(
    readings: DataFrame,
    sensor_dim: DataFrame,
    greenhouses: DataFrame,
    window: TrailingWindow,
) -> DataFrame:
    """Report whether each channel can be scored at the end of the window.

    Returns six rows for every greenhouse that is listed or has a sensor. ``state`` is 'no_sensor', 'never_reported',
    'silent' if no sensor reported within the window, or otherwise 'ok'.
    """
    past_readings = readings.filter(F.col("timestamp_leitura") <= window.as_of)
    last_seen = past_readings.groupBy("sensor_id").agg(
        F.max("timestamp_leitura").alias("last_seen")
    )
    sensors = sensor_dim.filter("channel IS NOT NULL").join(
        last_seen, "sensor_id", "left"
    )
    greenhouse_ids = (
        greenhouses.selectExpr("id AS estufa_id")
        .union(sensor_dim.select("estufa_id"))
        .distinct()
    )
    all_channels = greenhouse_ids.withColumn(
        "channel", F.explode(F.lit(list(CHANNELS)))
    )
    grouped = all_channels.unionByName(sensors, allowMissingColumns=True).groupBy(
        "estufa_id", "channel"
    )
    state = (
        F.when(F.col("n_sensors") == 0, "no_sensor")
        .when(F.isnull("last_seen"), "never_reported")
        .when(F.col("n_reporting") == 0, "silent")
        .otherwise("ok")
    )
    return grouped.agg(
        F.count("sensor_id").alias("n_sensors"),
        F.count_if(F.col("last_seen") >= window.start).alias("n_reporting"),
        F.max("last_seen").alias("last_seen"),
    ).withColumn("state", state)


def sensor_outages(
    readings: DataFrame,
    sensors: DataFrame,
    as_of: datetime,
    max_intervals: int = OUTAGE_INTERVALS,
) -> DataFrame:
    """Find gaps longer than ``max_intervals`` reading intervals per registered sensor. ``next_seen`` is null if ongoing.

    Readings are first grouped into time buckets as long as that threshold. No outage fits within one bucket, so only
    each bucket's first and last reading are needed.
    """
    interval_expr = f"if(intervalo_leitura_segundos > 0, intervalo_leitura_segundos, {READING_INTERVAL_SECONDS})"
    thresholds = sensors.selectExpr(
        "id AS sensor_id",
        "estufa_id",
        f"{max_intervals}L * {interval_expr} AS patience",
    )
    buckets = (
        lookup_join(
            readings.filter(F.col("timestamp_leitura") <= as_of),
            thresholds,
            "sensor_id",
        )
        .withColumn(
            "spell", F.expr("floor(unix_seconds(timestamp_leitura) / patience)")
        )
        .groupBy("sensor_id", "estufa_id", "patience", "spell")
        .agg(
            F.min("timestamp_leitura").alias("first_seen"),
            F.max("timestamp_leitura").alias("last_seen"),
        )
        .withColumn(SLICE, F.floor(F.col("spell") / _SPELLS_PER_SLICE))
    )

    def with_next_seen(df: DataFrame, newest_first: WindowSpec) -> DataFrame:
        return df.withColumn("next_seen", F.lag("first_seen").over(newest_first))

    gaps = apply_with_lookback(
        buckets, ["sensor_id"], F.desc("spell"), 1, with_next_seen
    )
    gaps = gaps.withColumn(
        "gap_seconds",
        seconds_between("last_seen", F.coalesce("next_seen", F.lit(as_of))),
    )
    outages = gaps.filter("gap_seconds > patience")
    return outages.select(
        "sensor_id", "last_seen", "estufa_id", "next_seen", "gap_seconds"
    )


def fill_audit(history: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Report observed, filled and missing counts and the max fill age per greenhouse and channel of a ``bucket_history``.

    Each value is replaced with its bucket timestamp, so forward filling reveals the source bucket of every row's value.
    """
    source_times = history.withColumns(
        {
            name: F.expr(f"nvl2({name}, unix_seconds(bucket_ts), NULL)")
            for name in CHANNELS
        }
    )
    ages = forward_fill_history(source_times, grid).selectExpr(
        "estufa_id",
        *[f"unix_seconds(bucket_ts) - {name} AS {name}" for name in CHANNELS],
    )
    audit_structs = ", ".join(
        f"""struct('{name}' AS channel, count_if({name} = 0) AS n_observed, count_if({name} > 0) AS n_filled,
            count(*) - count({name}) AS n_missing, nullif(max({name}), 0) AS max_fill_age_seconds)"""
        for name in CHANNELS
    )
    return (
        ages.groupBy("estufa_id")
        .agg(F.expr(f"array({audit_structs}) AS audits"))
        .selectExpr("estufa_id", "inline(audits)")
    )


def compute_arrival_delays(
    readings: DataFrame, sensors: DataFrame, grid: Grid = Grid()
) -> DataFrame:
    """Compute ingestion latency in seconds per greenhouse. A reading is late if delayed by more than one bucket."""
    ingested = attach_greenhouse(
        readings.filter("created_at IS NOT NULL"), sensors, "inner"
    )
    delays = ingested.withColumn(
        "delay", seconds_between("timestamp_leitura", "created_at")
    )
    percentiles = F.percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return delays.groupBy("estufa_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("delay") > grid.bucket_seconds).alias("n_late"),
        *[percentiles[i].alias(name) for i, name in enumerate(["p50", "p95", "p99"])],
        F.max("delay").alias("max_delay"),
    )


def estimate_active_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Estimate distinct sensors and greenhouses per clock hour, and distinct sensors over the trailing 24 hours.

    The 24-hour count merges the hourly HLL sketches, so readings are scanned once and only sketches are shuffled.
    """
    enriched = attach_greenhouse(readings, sensors).withColumn(
        "hour", period_number("timestamp_leitura", HOUR)
    )
    hourly = enriched.groupBy("hour").agg(
        F.count("*").alias("n_readings"),
        F.hll_sketch_agg("sensor_id", _SKETCH_BITS).alias("sketch"),
        F.hll_sketch_estimate(F.hll_sketch_agg("estufa_id", _SKETCH_BITS)).alias(
            "greenhouses"
        ),
    )
    hourly = hourly.withColumn("sensors", F.hll_sketch_estimate("sketch"))
    exploded = hourly.withColumn(
        "last_hour", F.expr("explode(sequence(hour, hour + 23))")
    )
    hourly_metrics = ["n_readings", "sensors", "greenhouses"]
    rolling = exploded.groupBy(
        F.timestamp_seconds(F.col("last_hour") * HOUR).alias("hour_ts")
    ).agg(
        *[
            F.expr(f"max(if(hour = last_hour, {name}, NULL)) AS {name}")
            for name in hourly_metrics
        ],
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sensors_24h"),
    )
    return rolling.filter("n_readings IS NOT NULL")
