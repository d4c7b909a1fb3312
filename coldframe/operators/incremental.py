"""Incremental updates of a time-bucketed table from out-of-order readings, without reprocessing its full history.

Each stored row keeps its observations in ``<channel>_seen`` alongside the columns derived from them. A derived value
may depend on the preceding ``lookback_rows`` rows, regardless of their age, so the rows to load are found from an
*occupancy* table of row counts per greenhouse and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldframe.domain import Grid
from coldframe.functions.timestamps import utc_date
from coldframe.operators.align import build_channel_cells, merge_cells, slice_cells
from coldframe.operators.sequences import (
    SLICE,
    WindowTransform,
    apply_with_lookback,
    cumulative_window,
)

SERIES_DAY_KEY = ["estufa_id", "reading_date"]


def seen(channel: str) -> str:
    return f"{channel}_seen"


def build_observation_rows(
    readings: DataFrame, grid: Grid, channels: Sequence[str]
) -> DataFrame:
    """Build cell rows from the readings, with each observation column renamed to ``<channel>_seen``."""
    return build_channel_cells(readings, grid, channels).withColumnsRenamed(
        {name: seen(name) for name in channels}
    )


def with_channel_values(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Add a column per channel with the value of its observation."""
    return df.withColumns(
        {channel: F.col(f"{seen(channel)}.valor") for channel in channels}
    )


def with_reading_date(df: DataFrame) -> DataFrame:
    return df.withColumn("reading_date", utc_date("bucket_ts"))


def count_rows_per_day(df: DataFrame) -> DataFrame:
    return (
        with_reading_date(df).groupBy(*SERIES_DAY_KEY).agg(F.count("*").alias("n_rows"))
    )


def find_days_to_load(
    occupancy: DataFrame, incoming: DataFrame, lookback_rows: int
) -> DataFrame:
    """Return (estufa_id, reading_date, revise) for days that incoming rows can affect and days needed for lookback."""
    touched = (
        with_reading_date(incoming)
        .select(*SERIES_DAY_KEY)
        .distinct()
        .withColumn("touched", F.lit(True))
    )
    days = occupancy.join(touched, "estufa_id", "left_semi").join(
        touched, SERIES_DAY_KEY, "full"
    )
    days = days.fillna({"n_rows": 0, "touched": False})

    asc_window = cumulative_window(
        Window.partitionBy("estufa_id").orderBy("reading_date")
    )
    desc_window = cumulative_window(
        Window.partitionBy("estufa_id").orderBy(F.desc("reading_date"))
    )
    days = days.withColumn("stop", F.sum("n_rows").over(asc_window)).withColumn(
        "start", F.expr("stop - n_rows")
    )
    rows_since_touched = F.col("start") - F.max(F.expr("if(touched, stop, NULL)")).over(
        asc_window
    )
    days = days.withColumn(
        "revise",
        F.col("touched") | F.coalesce(rows_since_touched < lookback_rows, F.lit(False)),
    )
    rows_until_revised = F.min(F.expr("if(revise, start, NULL)")).over(
        desc_window
    ) - F.col("stop")
    days = days.withColumn("feeds", rows_until_revised < lookback_rows)
    return days.filter("revise OR feeds").select(*SERIES_DAY_KEY, "revise")


def merge_and_recompute(
    incoming: DataFrame,
    stored: DataFrame | None,
    grid: Grid,
    lookback_rows: int,
    transform: WindowTransform,
    derived_columns: Sequence[str],
) -> DataFrame:
    """Merge incoming rows into the ``stored`` rows for ``find_days_to_load`` and recompute the days marked ``revise``.

    ``change_type`` is 'inserted' for a new row and 'updated' if a derived column changed. It is 'reobserved' if only
    the observations changed, which matters to later merges but not to consumers, and null if the row is unchanged.
    """
    if stored is None:
        recomputed = apply_with_lookback(
            slice_cells(incoming, grid),
            ["estufa_id"],
            "bucket_ts",
            lookback_rows,
            transform,
        )
        return recomputed.withColumn("change_type", F.lit("inserted"))

    outputs = F.struct(*derived_columns)
    inputs = F.struct(*incoming.columns)
    existing = stored.select(
        *incoming.columns,
        "revise",
        outputs.alias("old_outputs"),
        inputs.alias("old_inputs"),
    )
    merged = merge_cells(
        slice_cells(existing.unionByName(incoming, allowMissingColumns=True), grid),
        ["estufa_id", SLICE],
    )
    recomputed = apply_with_lookback(
        merged, ["estufa_id"], "bucket_ts", lookback_rows, transform
    ).filter("revise IS NOT FALSE")
    change_type = (
        F.when(F.isnull("old_outputs"), "inserted")
        .when(outputs != F.col("old_outputs"), "updated")
        .when(inputs != F.col("old_inputs"), "reobserved")
    )
    return recomputed.withColumn("change_type", change_type).drop(
        "revise", "old_outputs", "old_inputs"
    )
