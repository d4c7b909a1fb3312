"""The labelled training table and its descriptive statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldframe.domain import (
    CHANNELS,
    CHANNEL_TO_FEATURE,
    FEATURES,
    LABEL,
    SOIL_CHANNEL,
    SOIL_FEATURE,
    SOIL_THRESHOLD,
)
from coldframe.functions.rules import needs_water

ROW_KEY = ["estufa_id", "bucket_ts"]
HISTOGRAM_BINS = 20

# Stored values have four decimal places, so scaling by this factor makes them integers.
_FIXED_POINT_SCALE = 10_000


def conform_features(df: DataFrame) -> DataFrame:
    """Select all columns other than features and channels, followed by the six features in model order.

    Each feature is read from its own column if present, falling back to its channel's column and then to null.
    """
    feature_to_channel = {
        feature: channel for channel, feature in CHANNEL_TO_FEATURE.items()
    }

    def resolve_feature(feature: str) -> Column:
        source_columns = [
            name
            for name in (feature, feature_to_channel[feature])
            if name in df.columns
        ]
        return (
            (F.col(source_columns[0]) if source_columns else F.lit(None))
            .cast("double")
            .alias(feature)
        )

    return df.select(
        *[name for name in df.columns if name not in FEATURES + CHANNELS],
        *map(resolve_feature, FEATURES),
    )


def training_rows(aligned: DataFrame, threshold: float = SOIL_THRESHOLD) -> DataFrame:
    """Convert aligned rows that have all six channels to features, and label them using the soil moisture rule."""
    complete_rows = conform_features(aligned).dropna(subset=list(FEATURES))
    return complete_rows.withColumn(LABEL, needs_water(SOIL_FEATURE, threshold))


def class_distribution(dataset: DataFrame) -> DataFrame:
    return dataset.groupBy(LABEL).agg(F.count("*").alias("n_rows"))


def stage_counts(
    raw: DataFrame, aligned: DataFrame, threshold: float = SOIL_THRESHOLD
) -> DataFrame:
    """Count rows and greenhouses at five stages, from ``raw`` readings (which need ``estufa_id``) to the two classes."""
    is_complete = " AND ".join(f"{channel} IS NOT NULL" for channel in CHANNELS)
    label = F.when(F.expr(is_complete), needs_water(SOIL_CHANNEL, threshold)).alias(
        LABEL
    )
    combined = raw.selectExpr("estufa_id", "TRUE AS is_raw").unionByName(
        aligned.select("estufa_id", F.lit(False).alias("is_raw"), label),
        allowMissingColumns=True,
    )
    stage_filters = {
        "raw": "is_raw",
        "aligned": "NOT is_raw",
        "dataset": f"{LABEL} IS NOT NULL",
        "class_0": f"{LABEL} = 0",
        "class_1": f"{LABEL} = 1",
    }
    counts = combined.groupBy("estufa_id").agg(
        *[
            F.expr(f"count_if({condition}) AS {stage}")
            for stage, condition in stage_filters.items()
        ]
    )
    stage_structs = ", ".join(
        f"""struct('{stage}' AS stage, nvl(sum({stage}), 0) AS n_rows,
            count_if({stage} > 0 AND estufa_id IS NOT NULL) AS n_greenhouses)"""
        for stage in stage_filters
    )
    return counts.selectExpr(f"array({stage_structs}) AS lines").selectExpr(
        "inline(lines)"
    )


def feature_histograms(dataset: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Return ``(feature, bin, lo, hi, n)`` for equal-width bins over each feature's range, including empty bins.

    The last bin includes the maximum, and a constant feature's range is padded by 0.5 on each side. Binning uses integer
    arithmetic, so values on a bin edge are assigned exactly. The dataset is scanned twice; pass a materialized table.
    """
    scaled = dataset.selectExpr(
        *[
            f"bigint(rint({feature} * {_FIXED_POINT_SCALE})) AS {feature}"
            for feature in FEATURES
        ]
    )
    values = scaled.unpivot([], list(FEATURES), "feature", "value")
    ranges = values.groupBy("feature").agg(
        F.min("value").alias("least"), F.max("value").alias("most")
    )
    ranges = ranges.selectExpr(
        "feature",
        f"least - if(least = most, {_FIXED_POINT_SCALE // 2}, 0) AS start",
        f"if(least = most, {_FIXED_POINT_SCALE}, most - least) AS span",
    )
    # Safe to broadcast: there is one row for each of the six features.
    binned = values.join(F.broadcast(ranges), "feature").selectExpr(
        "feature", f"int(least({bins} * (value - start) div span, {bins - 1})) AS bin"
    )
    all_bins = ranges.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
    return all_bins.join(
        binned.groupBy("feature", "bin").count(), ["feature", "bin"], "left"
    ).selectExpr(
        "feature",
        "bin",
        f"(start * {bins} + span * bin) / {bins * _FIXED_POINT_SCALE} AS lo",
        f"(start * {bins} + span * (bin + 1)) / {bins * _FIXED_POINT_SCALE} AS hi",
        "nvl(count, 0) AS n",
    )
