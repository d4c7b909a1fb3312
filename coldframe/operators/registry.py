"""Sensor registry lookups. The registry grows with the fleet, so it is never assumed to be small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldframe.domain import CHANNELS
from coldframe.functions.text import normalize_code, normalize_crop_name, trim
from coldframe.operators.joins import lookup_join


def build_sensor_dimension(
    sensors: DataFrame,
    sensor_types: DataFrame,
    channel_map: DataFrame | None = None,
    sensor_channels: DataFrame | None = None,
) -> DataFrame:
    """Return (sensor_id, estufa_id, codigo_sensor, channel) for each registered sensor.

    The channel is resolved in order of precedence: ``sensor_channels`` by sensor id, ``sensor_channels`` by sensor code
    (ignoring case and padding), ``channel_map`` by type code, then the type code itself. It is null unless the result
    is one of the six ``CHANNELS``.
    """

    def override_channel(
        df: DataFrame, join_key: Column, mapping: DataFrame, mapping_key: Column
    ) -> DataFrame:
        overrides = mapping.groupBy(mapping_key.alias("_key")).agg(
            F.min("channel").alias("_mapped")
        )
        joined = lookup_join(df.withColumn("_key", join_key), overrides, "_key", "left")
        return joined.withColumn("channel", F.coalesce("_mapped", "channel")).drop(
            "_key", "_mapped"
        )

    sensor_types = sensor_types.withColumn("channel", F.col("codigo"))
    if channel_map is not None:
        sensor_types = override_channel(
            sensor_types, F.col("codigo"), channel_map, F.col("codigo")
        )
    enriched = lookup_join(
        sensors,
        sensor_types.selectExpr("id AS tipo_sensor_id", "channel"),
        "tipo_sensor_id",
        "left",
    )
    if sensor_channels is not None:
        enriched = override_channel(
            enriched,
            normalize_code("codigo_sensor"),
            sensor_channels,
            normalize_code("codigo_sensor"),
        )
        enriched = override_channel(
            enriched, F.col("id"), sensor_channels, F.col("sensor_id")
        )
    return enriched.selectExpr(
        "id AS sensor_id",
        "estufa_id",
        "codigo_sensor",
        f"if(channel IN {CHANNELS}, channel, NULL) AS channel",
    )


def attach_channel(
    readings: DataFrame,
    sensor_dim: DataFrame,
    channels: Sequence[str] | None = None,
    spread: Sequence[str] = ("id",),
) -> DataFrame:
    """Return registered sensors' readings with ``estufa_id`` and ``channel``, optionally filtered to ``channels``."""
    if channels is not None:
        sensor_dim = sensor_dim.filter(F.col("channel").isin(*channels))
    return lookup_join(
        readings,
        sensor_dim.select("sensor_id", "estufa_id", "channel"),
        "sensor_id",
        spread=spread,
    )


def attach_greenhouse(
    df: DataFrame,
    sensors: DataFrame,
    how: str = "left",
    spread: Sequence[str] = ("id",),
) -> DataFrame:
    """Add the ``estufa_id`` of each row's sensor."""
    return lookup_join(
        df, sensors.selectExpr("id AS sensor_id", "estufa_id"), "sensor_id", how, spread
    )


def sensor_label() -> Column:
    """Return the sensor's trimmed code, or 'sensor_<id>' if it is not registered."""
    return F.coalesce(
        trim("codigo_sensor"),
        F.concat(F.lit("sensor_"), F.col("sensor_id").cast("string")),
    )


def attach_sensor_code(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add ``estufa_id`` and the sensor label, as ``codigo_sensor``, to every reading."""
    sensor_lookup = sensors.selectExpr("id AS sensor_id", "estufa_id", "codigo_sensor")
    return lookup_join(readings, sensor_lookup, "sensor_id", "left").withColumn(
        "codigo_sensor", sensor_label()
    )


def attach_crop(df: DataFrame, greenhouses: DataFrame) -> DataFrame:
    """Add ``crop`` and ``nome`` to rows that are already aggregated per greenhouse."""
    joined = df.join(
        greenhouses.selectExpr("id AS estufa_id", "nome", "tipo_cultura"),
        "estufa_id",
        "left",
    )
    return joined.withColumn("crop", normalize_crop_name("tipo_cultura")).drop(
        "tipo_cultura"
    )


def _resolve_id_by_code(
    df: DataFrame,
    code_col: str,
    lookup: DataFrame,
    lookup_code_col: str,
    output_col: str,
    spread: Sequence[str],
) -> DataFrame:
    min_ids = lookup.groupBy(normalize_code(lookup_code_col).alias("_code")).agg(
        F.min("id").alias(output_col)
    )
    return lookup_join(
        df.withColumn("_code", normalize_code(code_col)),
        min_ids,
        "_code",
        "left",
        spread,
    ).drop("_code")


def resolve_sensor_id(
    df: DataFrame, sensors: DataFrame, spread: Sequence[str]
) -> DataFrame:
    """Add ``sensor_id``: the lowest id matching ``codigo_sensor``, ignoring case and padding, or null if unmatched."""
    return _resolve_id_by_code(
        df, "codigo_sensor", sensors, "codigo_sensor", "sensor_id", spread
    )


def resolve_sensor_type(staged: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Add ``tipo_sensor_id``: the lowest id matching ``tipo_codigo``, ignoring case and padding, or null if unmatched."""
    return _resolve_id_by_code(
        staged, "tipo_codigo", sensor_types, "codigo", "tipo_sensor_id", ["seq"]
    )
