"""Parse user-submitted JSON payloads and CSV files into feature rows for scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldframe.domain import FEATURES
from coldframe.functions.json_text import (
    as_object,
    as_objects,
    as_text,
    with_parsed_json,
)
from coldframe.functions.text import parse_double, trim


def filter_requests_by_format(requests: DataFrame, payload_format: str) -> DataFrame:
    """Return (pedido_id, received_at, body) for each distinct request in the given format."""
    return (
        requests.filter(F.col("formato") == payload_format).drop("formato").distinct()
    )


def parse_json_payloads(
    requests: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Parse each JSON ``body`` into one row per sample, with ``pos`` and the feature columns.

    A body must be an object or an array containing only objects. Any other body yields a single row with null ``pos``.
    Missing or non-numeric features are null.
    """
    passthrough_cols = [name for name in requests.columns if name != "body"]
    parsed = with_parsed_json(requests, "body").select(
        *passthrough_cols,
        F.coalesce(as_objects("document"), F.array(as_object("document"))).alias(
            "samples"
        ),
    )
    valid_samples = F.when(F.forall("samples", F.isnotnull), F.col("samples"))
    samples = parsed.select(
        *passthrough_cols, F.posexplode_outer(valid_samples).alias("pos", "sample")
    )
    feature_cols = [
        parse_double(trim(as_text(F.col("sample")[name]))).alias(name)
        for name in features
    ]
    return samples.select(*passthrough_cols, "pos", *feature_cols)


def parse_csv_payloads(
    files: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Parse each CSV ``body`` into one row per data line, with ``pos`` and the features matched by that file's header.

    Empty lines are skipped and quoted fields are not supported. Missing or non-numeric features are null.
    """
    passthrough_cols = [name for name in files.columns if name != "body"]
    with_lines = files.select(
        *passthrough_cols, F.array_remove(F.split("body", r"\r?\n"), "").alias("lines")
    )
    header = F.split(F.get("lines", 0), ",")
    feature_indices = F.array(
        *[F.array_position(header, name).cast("int") - 1 for name in features]
    )
    lines = with_lines.withColumn("places", feature_indices).selectExpr(
        *passthrough_cols, "places", "posexplode(lines) AS (line_no, line)"
    )
    rows = lines.filter("line_no > 0").selectExpr(
        *passthrough_cols, "line_no - 1 AS pos", "places", "split(line, ',') AS fields"
    )
    feature_cols = [
        parse_double(F.expr(f"trim(get(fields, places[{i}]))")).alias(name)
        for i, name in enumerate(features)
    ]
    return rows.select(*passthrough_cols, "pos", *feature_cols)
