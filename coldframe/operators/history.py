"""Analyses of the full reading history: dry-soil episodes, alert thresholds and daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coldframe.domain import (
    CHANNELS,
    SOIL_CHANNEL,
    SOIL_THRESHOLD,
    SOIL_THRESHOLD_RANGE,
)
from coldframe.functions.timestamps import utc_date
from coldframe.operators.registry import attach_crop
from coldframe.operators.sequences import apply_with_lookback, aggregate_runs

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def dry_soil_episodes(soil: DataFrame, threshold: float = SOIL_THRESHOLD) -> DataFrame:
    """Return each maximal run of a soil series below the threshold. Gaps in the readings don't end a run."""
    points = soil.withColumn("dry", F.col(SOIL_CHANNEL) < threshold)
    episodes = aggregate_runs(
        points, ["estufa_id"], "bucket_ts", "dry", {SOIL_CHANNEL: F.min}
    ).filter("dry")
    return episodes.selectExpr(
        "estufa_id",
        "started_at",
        "last_at AS last_low_at",
        "next_at AS recovered_at",
        "n_rows AS n_points",
        f"{SOIL_CHANNEL} AS min_umid_solo",
    )


def threshold_sweep(
    soil: DataFrame, threshold_range: tuple[int, int] = SOIL_THRESHOLD_RANGE
) -> DataFrame:
    """Count a soil series' low points, affected greenhouses and alerts for each integer threshold in the range.

    Avoids replicating points per threshold. A point is low from some threshold upward, and raises an alert from there
    until the previous point is also low, so it contributes at most two deltas to each count. The deltas are aggregated
    before being expanded across thresholds.
    """
    min_threshold, max_threshold = threshold_range
    range_end = max_threshold + 1

    def with_previous(points: DataFrame, window: WindowSpec) -> DataFrame:
        return points.withColumn(
            "previous_low_from", F.lag("low_from", default=range_end).over(window)
        )

    points = soil.withColumn(
        "low_from",
        F.expr(
            f"int(greatest({min_threshold}, least(floor({SOIL_CHANNEL}) + 1, {range_end})))"
        ),
    )
    deltas = apply_with_lookback(
        points, ["estufa_id"], "bucket_ts", 1, with_previous
    ).selectExpr(
        "estufa_id",
        "stack(2, low_from, 1, 1, greatest(low_from, previous_low_from), 0, -1) AS (step, n_low, n_alerts)",
    )
    deltas = deltas.groupBy("estufa_id", "step").agg(
        F.sum("n_low").alias("n_low"), F.sum("n_alerts").alias("n_alerts")
    )
    is_first_low = F.col("step") == F.min("step").over(Window.partitionBy("estufa_id"))
    deltas = deltas.withColumn("n_greenhouses", is_first_low.cast("int")).filter(
        F.col("step") < range_end
    )

    count_columns = ["n_low", "n_greenhouses", "n_alerts"]
    sums = [F.sum(name).alias(name) for name in count_columns]
    expanded = (
        deltas.groupBy("step")
        .agg(*sums)
        .selectExpr(
            f"explode(sequence(step, {max_threshold})) AS threshold", *count_columns
        )
    )
    all_thresholds = soil.sparkSession.range(
        min_threshold, range_end, numPartitions=1
    ).selectExpr("int(id) AS threshold")
    return (
        expanded.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(*sums)
        .fillna(0)
    )


def daily_kpi_rollup(aligned: DataFrame, greenhouses: DataFrame) -> DataFrame:
    """Compute the daily count, mean, min and max of each channel's aligned values by greenhouse, crop and fleet.

    Higher levels roll up the per-greenhouse counts and sums, so values are weighted equally and no crop is a hot key.
    """
    summaries_sql = ", ".join(
        f"""struct('{name}' AS channel, count({name}) AS n, sum({name}) AS total,
            min({name}) AS low, max({name}) AS high)""" for name in CHANNELS
    )
    daily = aligned.groupBy("estufa_id", utc_date("bucket_ts").alias("reading_date"))
    daily = attach_crop(
        daily.agg(F.expr(f"array({summaries_sql}) AS summaries")), greenhouses
    )
    levels_sql = "stack(3, 'greenhouse', string(estufa_id), 'crop', crop, 'fleet', 'all') AS (level, group_name)"
    partial_aggs = (
        daily.selectExpr("*", "inline(summaries)")
        .filter("n > 0")
        .selectExpr("*", levels_sql)
    )
    return partial_aggs.groupBy("reading_date", "channel", "level", "group_name").agg(
        F.sum("n").alias("n_values"),
        (F.sum("total") / F.sum("n")).alias("mean_value"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    )


def channel_quantiles(readings: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, and approximate 5th, 50th and 95th percentiles, per channel and day."""
    values = readings.withColumn("valor", F.col("valor").cast("double"))
    percentiles = F.percentile_approx("valor", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return values.groupBy(
        "channel", utc_date("timestamp_leitura").alias("reading_date")
    ).agg(
        F.count("*").alias("n"),
        F.min("valor").alias("min_value"),
        *[percentiles[i].alias(name) for i, name in enumerate(["p05", "p50", "p95"])],
        F.max("valor").alias("max_value"),
    )
