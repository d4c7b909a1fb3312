"""Validation of incoming readings: JSON batches from devices, and lines of text exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldframe.functions.json_text import (
    as_json,
    as_objects,
    as_text,
    preserve_number_literals,
    strip_number_markers,
    with_parsed_json,
)
from coldframe.functions.text import (
    normalize_code,
    parse_double,
    parse_iso_timestamp,
    parse_reading_value,
    trim,
    normalize_decimal_separator,
)
from coldframe.operators.registry import resolve_sensor_id

BAD_BODY = "bad_body"


def _is_blank(column: str) -> Column:
    return F.coalesce(trim(column), F.lit("")) == ""


def parse_batches(batches: DataFrame, keep_raw_data: bool = False) -> DataFrame:
    """Deduplicate batches and explode them into one row per element, with ``pos``, ``n_elements`` and ``element``.

    ``element`` is null if it is not a JSON object. A body that isn't a non-empty JSON array yields a single row with
    null ``pos``. ``keep_raw_data`` adds each element's ``raw_data`` as JSON text, preserving number literals and key
    order.
    """
    parsed = with_parsed_json(
        batches.dropDuplicates(["batch_id"]).withColumn(
            "body", preserve_number_literals("body")
        ),
        "body",
    )
    array_columns = {"element": as_objects("document")}
    if keep_raw_data:
        array_columns["as_sent"] = _raw_data_in_order()
    elements = parsed.withColumns(array_columns).select(
        "batch_id",
        "received_at",
        F.coalesce(F.array_size("element"), F.lit(0)).alias("n_elements"),
        F.arrays_zip(
            *[F.coalesce(name, F.array()).alias(name) for name in array_columns]
        ).alias("items"),
    )
    elements = elements.select("*", F.posexplode_outer("items").alias("pos", "item"))
    columns = ["batch_id", "received_at", "n_elements", "pos", "item.element"]
    if not keep_raw_data:
        return elements.select(*columns)
    elements = elements.withColumn(
        "sorted", F.to_json(F.col("item.element")["raw_data"])
    )
    original_json = F.when(
        F.left("sorted", F.lit(1)).isin("{", "["), F.col("item.as_sent")
    )
    return elements.select(
        *columns,
        strip_number_markers(F.coalesce(original_json, "sorted", F.lit("{}"))).alias(
            "raw_data"
        ),
    )


def _raw_data_in_order() -> Column:
    """Reparse a valid body if any ``raw_data`` has multiple keys, because variants don't preserve key order."""
    has_multiple_keys = F.exists(
        "element", lambda element: F.to_json(element["raw_data"]).contains(',"')
    )
    return F.when(
        has_multiple_keys,
        F.from_json("body", "array<struct<raw_data:string>>")["raw_data"],
    )


def validate_elements(elements: DataFrame, sensors: DataFrame) -> DataFrame:
    """Parse each element into a typed reading and add ``reason``: its first validation error, or null.

    ``codigo_sensor`` is the code as sent, or null if blank. A missing ``ts`` defaults to ``received_at``.
    """
    element = F.col("element")
    extracted = elements.withColumns(
        {
            "codigo_sensor": as_text(element["codigo_sensor"]),
            "_value": trim(as_text(element["valor"])),
            "_ts": F.nullif(as_text(element["ts"]), F.lit("")),
        }
    )
    switch_state = F.expr(
        "CASE to_json(element['valor']) WHEN 'true' THEN 1BD WHEN 'false' THEN 0BD END"
    )
    typed = resolve_sensor_id(
        extracted, sensors, spread=["batch_id", "pos"]
    ).withColumns(
        {
            "codigo_sensor": F.when(
                ~_is_blank("codigo_sensor"), F.col("codigo_sensor")
            ),
            "valor": F.coalesce(parse_reading_value(F.col("_value")), switch_state),
            "timestamp_leitura": F.when(
                F.isnull("_ts"), F.col("received_at")
            ).otherwise(parse_iso_timestamp(F.col("_ts"))),
        }
    )
    reason = (
        F.when(F.isnull("pos"), BAD_BODY)
        .when(F.isnull("element"), "bad_element")
        .when(F.isnull("codigo_sensor"), "empty_code")
        .when(F.isnull("sensor_id"), "unknown_sensor")
        .when(F.isnull("valor"), "bad_value")
        .when(F.isnull("timestamp_leitura"), "bad_ts")
    )
    return typed.withColumn("reason", reason).drop("element", "_value", "_ts")


def get_invalid_elements(validated: DataFrame) -> DataFrame:
    return validated.filter("pos IS NOT NULL AND reason IS NOT NULL").select(
        "batch_id", "pos", "codigo_sensor", "reason"
    )


def summarize_batch_validation(validated: DataFrame) -> DataFrame:
    """Return one row per batch: 'accepted' with the insert count, 'rejected' with all errors in order, or 'bad_body'."""
    error = F.expr(
        "if(pos IS NOT NULL AND reason IS NOT NULL, struct(pos, codigo_sensor, reason), NULL)"
    )
    batches = validated.groupBy("batch_id", "n_elements").agg(
        F.sort_array(F.collect_list(error)).alias("faults")
    )
    return batches.selectExpr(
        "batch_id",
        f"CASE WHEN n_elements = 0 THEN '{BAD_BODY}' WHEN size(faults) > 0 THEN 'rejected' ELSE 'accepted' END verdict",
        "n_elements",
        "if(size(faults) = 0, n_elements, 0) AS inseridos",
        "faults",
    )


def with_accepted_flag(validated: DataFrame) -> DataFrame:
    """Add ``accepted``, true for elements of error-free batches. Each batch is one input row, which bounds the window."""
    return validated.withColumn(
        "accepted", F.count("reason").over(Window.partitionBy("batch_id")) == 0
    )


def find_unregistered_codes(elements: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return each received sensor code missing from the registry, with the number of readings lost in its batches."""
    raw_code = F.col("element")["codigo_sensor"]
    normalized = elements.withColumn(
        "codigo_sensor",
        F.when(as_json(raw_code).startswith('"'), normalize_code(as_text(raw_code))),
    )
    resolved = resolve_sensor_id(
        normalized.drop("element"), sensors, spread=["batch_id", "pos"]
    )
    unregistered = resolved.filter("sensor_id IS NULL AND codigo_sensor <> ''")
    per_batch = unregistered.groupBy(
        "codigo_sensor", "batch_id", "received_at", "n_elements"
    ).count()
    return per_batch.groupBy("codigo_sensor").agg(
        F.sum("count").alias("n_elements"),
        F.count("*").alias("n_batches"),
        F.sum("n_elements").alias("n_elements_lost"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def _normalize_lines(lines: DataFrame) -> DataFrame:
    return lines.distinct().select(
        "linha_id",
        trim("codigo_sensor").alias("codigo_sensor"),
        normalize_decimal_separator("valor").alias("valor"),
        trim("timestamp_leitura").alias("timestamp_leitura"),
        F.struct("codigo_sensor", "valor", "timestamp_leitura").alias("as_written"),
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Parse text readings for analysis. Invalid numbers become null; lines with invalid timestamps are dropped."""
    typed_columns = {
        "valor": parse_double(F.col("valor")),
        "timestamp_leitura": parse_iso_timestamp(F.col("timestamp_leitura")),
    }
    return (
        _normalize_lines(lines)
        .withColumns(typed_columns)
        .filter("timestamp_leitura IS NOT NULL")
        .drop("as_written")
    )


def validate_lines(lines: DataFrame, sensors: DataFrame) -> DataFrame:
    """Parse text readings into their storage types, setting ``reason`` and ``as_written`` on invalid lines."""
    typed = resolve_sensor_id(
        _normalize_lines(lines), sensors, spread=["linha_id"]
    ).withColumns(
        {
            "valor": parse_reading_value(F.col("valor")),
            "timestamp_leitura": parse_iso_timestamp(F.col("timestamp_leitura")),
        }
    )
    reason = (
        F.when(F.isnull("timestamp_leitura"), "bad_ts")
        .when(_is_blank("codigo_sensor"), "empty_code")
        .when(F.isnull("sensor_id"), "unknown_sensor")
        .when(F.isnull("valor"), "bad_value")
    )
    return typed.withColumn("reason", reason).withColumn(
        "as_written", F.expr("if(reason IS NULL, NULL, as_written)")
    )
