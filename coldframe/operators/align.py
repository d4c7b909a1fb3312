"""Resample irregular readings: bucket by time, keep the last value, pivot by channel and forward-fill up to a limit.

An *observation* is a ``struct<at, id, valor>``. The maximum observation is the latest reading, with ties broken by
highest id, so merging with ``max`` is order-independent and idempotent. A *cell row* holds one observation per channel
for a greenhouse and bucket. Buckets without readings are never created.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coldframe.domain import CHANNELS, SOIL_CHANNEL, Grid
from coldframe.functions.timestamps import MICROS_PER_SECOND, floor_time
from coldframe.operators.sequences import (
    apply_with_lookback,
    slice_by_time,
    cumulative_window,
)

OBSERVATION_SCHEMA = "struct<at:timestamp,id:bigint,valor:double>"


def observation_struct() -> Column:
    """Build an observation struct from a reading, preserving the value's stored type."""
    return F.struct(F.col("timestamp_leitura").alias("at"), "id", "valor")


def channel_conditions(channels: Sequence[str] = CHANNELS) -> dict[str, str]:
    """Map each channel to its SQL filter condition, for use with ``pivot_latest_observations``."""
    return {channel: f"channel = '{channel}'" for channel in channels}


def _id_bits(grid: Grid) -> int:
    return 63 - (grid.bucket_seconds * MICROS_PER_SECOND).bit_length()


def _with_bucket_rank(readings: DataFrame, grid: Grid) -> DataFrame:
    """Add ``bucket_ts``, ``_id_high`` and a ``_rank`` that orders readings within each (bucket_ts, _id_high) group."""
    bucket_micros = grid.bucket_seconds * MICROS_PER_SECOND
    id_bits = _id_bits(grid)
    id_mask = f"{2**id_bits - 1}L"
    return readings.withColumns(
        {
            "bucket_ts": floor_time("timestamp_leitura", grid.bucket_seconds),
            "_id_high": F.expr(f"id & ~{id_mask}"),
            "_rank": F.expr(
                f"shiftleft(pmod(unix_micros(timestamp_leitura), {bucket_micros}L), {id_bits}) | (id & {id_mask})"
            ),
        }
    )


def downsample_readings(readings: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Keep the latest reading per sensor and bucket, which is all that alignment needs, to reduce data before joins.

    Spark uses sort aggregation for structs and hash aggregation for numbers, which is about three times as fast.
    Readings are therefore ranked by a single integer: the offset within the bucket, followed by as many low bits of the
    id as fit. The id's high bits are added to the grouping key, so if ids are very far apart, a bucket keeps several
    readings distributed across tasks, and ``pivot_latest_observations`` selects the latest.
    """
    id_bits = _id_bits(grid)
    id_mask = f"{2**id_bits - 1}L"
    grouped = _with_bucket_rank(readings, grid).groupBy(
        "sensor_id", "bucket_ts", "_id_high"
    )
    return grouped.agg(
        F.max("_rank").alias("_rank"), F.max_by("valor", "_rank").alias("valor")
    ).selectExpr(
        f"_id_high | (_rank & {id_mask}) AS id",
        "sensor_id",
        "valor",
        f"timestamp_micros(unix_micros(bucket_ts) + shiftright(_rank, {id_bits})) AS timestamp_leitura",
    )


def pivot_latest_observations(
    readings: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, str],
    bucket_seconds: int,
) -> DataFrame:
    """Return the latest observation per key, bucket and column. ``conditions`` maps column names to SQL filters."""
    observation = "struct(timestamp_leitura AS at, id, double(valor) AS valor)"
    buckets = readings.groupBy(
        *keys, floor_time("timestamp_leitura", bucket_seconds).alias("bucket_ts")
    )
    return buckets.agg(
        *[
            F.expr(f"max({observation}) FILTER (WHERE {condition}) AS {name}")
            for name, condition in conditions.items()
        ]
    )


def merge_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge cell rows into one row per key and bucket by taking the max of every other column.

    This combines rows that were aggregated at different times; each bucket has only a few. The result is partitioned
    by ``keys`` for downstream window functions.
    """
    aggs = [
        F.max(name).alias(name)
        for name in cells.columns
        if name not in (*keys, "bucket_ts")
    ]
    return cells.repartition(*keys).groupBy(*keys, "bucket_ts").agg(*aggs)


def slice_cells(cells: DataFrame, grid: Grid) -> DataFrame:
    """Split an unbounded history of cell rows into time slices for the operators in ``sequences``."""
    return slice_by_time(cells, "bucket_ts", grid.slice_seconds)


def build_channel_cells(
    readings: DataFrame, grid: Grid = Grid(), channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Build cell rows from readings that have an ``estufa_id`` and a ``channel`` in ``channels``."""
    return pivot_latest_observations(
        readings, ["estufa_id"], channel_conditions(channels), grid.bucket_seconds
    )


def extract_cell_values(
    cells: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Replace each observation with its value."""
    return cells.withColumns(
        {channel: F.col(f"{channel}.valor") for channel in channels}
    )


def pivot_channel_values(downsampled: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Compute the values of ``build_channel_cells`` for downsampled readings without sorting them.

    After downsampling, a greenhouse's bucket has one reading per sensor, each in a different task, so map-side
    aggregation has nothing to combine. The readings are shuffled as narrow rows and hash-aggregated by rank instead.
    Only the resulting rows, one per bucket unless ids are very far apart, are compared as structs.
    """

    def aggregate_latest(channel: str) -> Column:
        channel_filter = f"FILTER (WHERE channel = '{channel}')"
        rank = f"max(_rank) {channel_filter}"
        value = f"max_by(double(valor), _rank) {channel_filter}"
        sort_fields = (
            f"shiftright({rank}, {_id_bits(grid)}) AS micros, _id_high, {rank} AS rank"
        )
        return F.expr(
            f"if({rank} IS NULL, NULL, struct({sort_fields}, {value} AS valor)) AS {channel}"
        )

    keys = ["estufa_id", "bucket_ts", "_id_high"]
    partial_aggs = (
        _with_bucket_rank(downsampled, grid)
        .repartition(*keys)
        .groupBy(*keys)
        .agg(*map(aggregate_latest, CHANNELS))
    )
    return extract_cell_values(
        partial_aggs.groupBy("estufa_id", "bucket_ts").agg(
            *[F.max(name).alias(name) for name in CHANNELS]
        )
    )


def forward_fill(
    df: DataFrame, window: WindowSpec, limit: int, columns: Sequence[str] = CHANNELS
) -> DataFrame:
    """Forward-fill each column's last non-null value for at most ``limit`` rows, regardless of time gaps."""
    running_window = cumulative_window(window)

    def fill_column(name: str) -> Column:
        valid_until = F.max(F.expr(f"if({name} IS NULL, NULL, _row + {limit}L)")).over(
            running_window
        )
        return F.when(
            F.col("_row") <= valid_until,
            F.last(name, ignorenulls=True).over(running_window),
        )

    numbered = df.withColumn("_row", F.row_number().over(window))
    return numbered.withColumns({name: fill_column(name) for name in columns}).drop(
        "_row"
    )


def forward_fill_history(
    series: DataFrame, grid: Grid, columns: Sequence[str] = CHANNELS
) -> DataFrame:
    """Forward-fill each greenhouse's time-sliced rows."""
    limit = grid.fill_limit
    return apply_with_lookback(
        series,
        ["estufa_id"],
        "bucket_ts",
        limit,
        lambda df, window: forward_fill(df, window, limit, columns),
    )


def bucket_history(
    readings: DataFrame, grid: Grid = Grid(), channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Return each greenhouse's latest value per channel and bucket, time-sliced but not forward-filled."""
    return extract_cell_values(
        slice_cells(build_channel_cells(readings, grid, channels), grid), channels
    )


def build_soil_series(soil_readings: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """(estufa_id, bucket_ts, umid_solo): one sliced point per bucket that holds a soil-moisture reading."""
    return bucket_history(soil_readings, grid, [SOIL_CHANNEL])


def align(
    readings: DataFrame, grid: Grid = Grid(), span_minutes: int | None = None
) -> DataFrame:
    """(estufa_id, bucket_ts, six channels), forward-filled, from thinned readings with ``estufa_id`` and ``channel``.

    If the readings are known to span no more than ``span_minutes`` and that fits one slice, there are no seams to mend.
    """
    pivoted = pivot_channel_values(readings, grid)
    if span_minutes is not None and span_minutes * 60 <= grid.slice_seconds:
        return forward_fill(
            pivoted,
            Window.partitionBy("estufa_id").orderBy("bucket_ts"),
            grid.fill_limit,
        )
    return forward_fill_history(slice_cells(pivoted, grid), grid)


def get_latest_row(df: DataFrame) -> DataFrame:
    """Return each greenhouse's latest row, even if it contains nulls."""
    aggs = [
        F.max_by(name, "bucket_ts").alias(name)
        for name in df.columns
        if name != "estufa_id"
    ]
    return df.groupBy("estufa_id").agg(*aggs)


def get_last_complete_row(df: DataFrame) -> DataFrame:
    """Return each greenhouse's latest row with all six channels non-null, if any."""
    return get_latest_row(df.dropna(subset=list(CHANNELS)))


def bucket_last(readings: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Downsample to the latest reading per sensor and bucket, along with the bucket's reading count."""
    buckets = readings.groupBy(
        floor_time("timestamp_leitura", grid.bucket_seconds).alias("bucket_ts"),
        "sensor_id",
    )
    return buckets.agg(
        F.max(observation_struct()).alias("kept"), F.count("*").alias("n_readings")
    ).selectExpr(
        "sensor_id",
        "bucket_ts",
        "kept.valor",
        "kept.id AS leitura_id",
        "kept.at AS observed_at",
        "n_readings",
    )


def latest_per_sensor(readings: DataFrame) -> DataFrame:
    """Return all readings at each sensor's latest timestamp. Each task drops older readings before the shuffle."""
    recency_rank = F.rank().over(
        Window.partitionBy("sensor_id").orderBy(F.desc("timestamp_leitura"))
    )
    return (
        readings.withColumn("_age", recency_rank)
        .filter("_age = 1")
        .select("id", "sensor_id", "valor", "timestamp_leitura")
    )


def get_latest_per_sensor(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each sensor, breaking ties by highest id."""
    latest = readings.groupBy("sensor_id").agg(
        F.max(observation_struct()).alias("last")
    )
    return latest.selectExpr(
        "last.id", "sensor_id", "last.valor", "last.at AS timestamp_leitura"
    )


def latest_snapshot(
    readings: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Return each greenhouse's latest value per channel, from readings with ``estufa_id`` and ``channel``."""
    aggs = [
        F.max(F.when(F.col("channel") == name, observation_struct()))["valor"].cast(
            "double"
        )
        for name in channels
    ]
    return readings.groupBy("estufa_id").agg(*aggs).toDF("estufa_id", *channels)
