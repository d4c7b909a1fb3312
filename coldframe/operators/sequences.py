"""Order-dependent calculations on series of any length.

A window partitioned only by greenhouse or sensor would sort an entire history in one task. These operators split each
series into slices, process the slices in parallel, and then reconcile slice boundaries using a few rows per slice. The
results match those of a single window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coldframe.functions.timestamps import period_number, seconds_between
from coldframe.session import get_shuffle_partitions

# The slice index column. It must be monotonic (non-decreasing or non-increasing) along each series.
SLICE = "_slice"

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]

_CUT_SAMPLE_FRACTION = 0.05


def cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def quantile_cuts(df: DataFrame, column: str) -> list[float]:
    """Return split points dividing a numeric or timestamp column into similar-sized buckets, a few per shuffle partition.

    They are estimated from a sample, which only affects how evenly work is distributed.
    """
    num_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    sample = df.select(F.col(column).cast("double")).sample(
        _CUT_SAMPLE_FRACTION, seed=0
    )
    return sorted(
        set(
            sample.approxQuantile(
                column,
                [i / num_buckets for i in range(1, num_buckets)],
                0.25 / num_buckets,
            )
        )
    )


def _with_range_bucket(
    df: DataFrame, column: str, splits: Sequence[float]
) -> DataFrame:
    """Add ``_part``, the range bucket index: the number of split points at or below the column's value."""
    if not splits:
        return df.withColumn("_part", F.lit(0))
    bucketizer = Bucketizer(
        splits=[float("-inf"), *splits, float("inf")],
        inputCol="_place",
        outputCol="_bucket",
    )
    bucketed = bucketizer.transform(
        df.withColumn("_place", F.col(column).cast("double"))
    )
    return bucketed.select(*df.columns, F.col("_bucket").cast("int").alias("_part"))


def slice_by_time(
    series: DataFrame, time_col: str, period_seconds: int, splits: Sequence[float] = ()
) -> DataFrame:
    """Add ``SLICE`` based on fixed periods of ``period_seconds``.

    If the row count per period is unbounded, as with raw timestamps, pass their ``quantile_cuts`` to split bursts.
    """
    return _with_range_bucket(series, time_col, splits).select(
        *series.columns,
        (period_number(time_col, period_seconds) + F.col("_part")).alias(SLICE),
    )


def slice_at_cuts(
    series: DataFrame, time_col: str, splits: Sequence[float], is_long: Column
) -> DataFrame:
    """Add ``SLICE``: the row's range bucket index if its series ``is_long``, and 0 otherwise."""
    slice_index = F.coalesce(F.when(is_long, F.col("_part")), F.lit(0))
    return _with_range_bucket(series, time_col, splits).select(
        *series.columns, slice_index.alias(SLICE)
    )


def apply_with_lookback(
    series: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    lookback: int,
    transform: WindowTransform,
) -> DataFrame:
    """Apply ``transform(df, window)``, where each row's result may depend on at most ``lookback`` preceding rows.

    Only the first ``lookback`` rows of a slice can depend on earlier slices. The first and last ``lookback`` rows of
    every slice are therefore copied into an extra boundary group per series, where the leading rows have their actual
    predecessors.
    """
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(order_by)
    flagged = series.withColumns(
        {
            "_head": F.row_number().over(slice_window) <= lookback,
            "_tail": F.isnull(F.lead(SLICE, lookback).over(slice_window)),
        }
    )
    grouped = flagged.withColumn(
        "_group",
        F.expr(f"explode(if(_head OR _tail, array({SLICE}, NULL), array({SLICE})))"),
    )
    transformed = transform(
        grouped, Window.partitionBy(*keys, "_group").orderBy(order_by)
    )
    return transformed.filter("_head = (_group IS NULL)").drop(
        "_head", "_tail", "_group", SLICE
    )


def aggregate_runs(
    series: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    measures: Mapping[str, Callable[[str], Column]] | None = None,
    max_gap_seconds: float | None = None,
) -> DataFrame:
    """Aggregate a series into maximal runs of consecutive rows with the same non-null state (gaps and islands).

    Each run has ``started_at``, ``last_at``, ``next_at`` (the next row's timestamp, if any), ``n_rows`` and a value for
    each column in ``measures``. Each aggregate must be able to merge its own partial results, like min, max and sum.
    A gap longer than ``max_gap_seconds`` also ends a run. Timestamps must be unique within a series.
    """
    measures = measures or {}

    def merge_adjacent_runs(
        partial_runs: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("started_at")
        # A partial run with next_at set has already ended, so it cannot be extended.
        continues_run = F.isnull(F.lag("next_at").over(window)) & (
            F.lag(state_col).over(window) == F.col(state_col)
        )
        if max_gap_seconds is not None:
            continues_run &= (
                seconds_between(F.lag("last_at").over(window), "started_at")
                <= max_gap_seconds
            )
        flagged = partial_runs.withColumns(
            {
                "_starts": F.when(continues_run, 0).otherwise(1),
                "_next": F.lead("started_at").over(window),
            }
        )
        numbered = flagged.withColumn(
            "_run", F.sum("_starts").over(cumulative_window(window))
        )
        return numbered.groupBy(*partition_cols, "_run", state_col).agg(
            F.min("started_at").alias("started_at"),
            F.max("last_at").alias("last_at"),
            F.max_by(F.coalesce("next_at", "_next"), "started_at").alias("next_at"),
            F.sum("n_rows").alias("n_rows"),
            *[agg_func(name).alias(name) for name, agg_func in measures.items()],
        )

    single_row_runs = series.selectExpr(
        "*",
        f"{time_col} AS started_at",
        f"{time_col} AS last_at",
        "timestamp(NULL) AS next_at",
        "1 AS n_rows",
    )
    partial_runs = merge_adjacent_runs(single_row_runs, [*keys, SLICE])
    # Move each slice's first and last run into one boundary group per series. Interior runs are already complete.
    partial_runs = partial_runs.withColumn(
        "_group", F.expr(f"if(_run = 1 OR next_at IS NULL, NULL, {SLICE})")
    )
    return merge_adjacent_runs(partial_runs, [*keys, "_group"]).drop("_group", "_run")


def with_running_totals(
    series: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-series cumulative sum, including the current row, for each entry in ``totals``. Slices must ascend."""
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_slice = series.groupBy(*keys, SLICE).agg(
        *[F.sum(amount).alias(name) for name, amount in totals.items()]
    )
    offsets = per_slice.withColumns(
        {
            name: F.coalesce(F.sum(name).over(preceding_slices), F.lit(0))
            for name in totals
        }
    )
    slice_window = cumulative_window(
        Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    )
    running_totals = {
        name: F.col(name) + F.sum(amount).over(slice_window)
        for name, amount in totals.items()
    }
    return series.join(offsets, [*keys, SLICE]).withColumns(running_totals).drop(SLICE)


def assign_ids(
    df: DataFrame, order_by: Sequence[str], after: int, id_col: str = "id"
) -> tuple[DataFrame, int]:
    """Assign consecutive ids from ``after + 1`` in the total order ``order_by``; return the rows and their count.

    Rows are bucketed by quantiles of the first ordering column, which must be numeric with few ties, and only the
    bucket sizes are collected. The input is scanned three times, so pass a materialized table.
    """
    splits = quantile_cuts(df, order_by[0]) or [0.0]
    bucketed = _with_range_bucket(df, order_by[0], splits)
    bucket_sizes = dict(bucketed.groupBy("_part").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(len(splits))), initial=after
    )
    offset = F.expr(f"array({', '.join(f'{start}L' for start in offsets)})[_part]")
    numbered = bucketed.withColumn(
        id_col,
        offset + F.row_number().over(Window.partitionBy("_part").orderBy(*order_by)),
    )
    return numbered.drop("_part"), sum(bucket_sizes.values())
