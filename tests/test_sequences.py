"""Test sliced operators against plain Python loops over full series, and joins against nested-loop references."""

from __future__ import annotations

from datetime import timedelta
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from coldframe.operators.align import forward_fill
from coldframe.operators.joins import as_of_join, lookup_join
from coldframe.operators.sequences import (
    SLICE,
    assign_ids,
    apply_with_lookback,
    with_running_totals,
    aggregate_runs,
)
from coldframe.sources.scratch import materialize
from tests.builders import NOW
from tests.compare import assert_same_rows

parametrize_slice_width = pytest.mark.parametrize("width", [1, 7, 60, 10_000])


def _make_series(values) -> dict:
    """Return ordered (tick, value) pairs for each key, including a null key, with dense and sparse intervals."""
    rng = Random(3)
    sizes = {1: 400, 2: 1, None: 40}
    ticks = {
        key: accumulate(rng.choices([1, 1, 1, 2, 3, 90], k=size))
        for key, size in sizes.items()
    }
    return {
        key: [(tick, rng.choice(values)) for tick in key_ticks]
        for key, key_ticks in ticks.items()
    }


def _make_sliced_df(spark, series: dict, width: int):
    rows = [
        (key, tick, _tick_to_timestamp(tick), value)
        for key, points in series.items()
        for tick, value in points
    ]
    df = spark.createDataFrame(
        Random(0).sample(rows, len(rows)), "key int, tick int, at timestamp, value int"
    )
    return df.withColumn(SLICE, F.floor(F.col("tick") / width))


def _tick_to_timestamp(tick: int):
    return NOW + timedelta(seconds=tick)


@parametrize_slice_width
@pytest.mark.parametrize("limit", [0, 10])
def test_forward_fill_spans_multiple_slices(spark, width, limit):
    series = _make_series([None] * 40 + list(range(5)))
    expected = []
    for key, points in series.items():
        for i, (tick, _) in enumerate(points):
            lookback_values = [
                value
                for _, value in points[max(0, i - limit) : i + 1]
                if value is not None
            ]
            expected.append(
                (key, tick, lookback_values[-1] if lookback_values else None)
            )

    def fill(df, window):
        return forward_fill(df, window, limit, ["value"])

    assert_same_rows(
        apply_with_lookback(
            _make_sliced_df(spark, series, width), ["key"], "tick", limit, fill
        ).drop("at"),
        expected,
    )


@parametrize_slice_width
@pytest.mark.parametrize("max_gap", [None, 2])
def test_runs_are_merged_across_slices(spark, width, max_gap):
    series = _make_series([0] + [1] * 9)
    expected = []
    for key, points in series.items():
        breaks = [
            a[1] != b[1] or (max_gap is not None and b[0] - a[0] > max_gap)
            for a, b in zip(points, points[1:])
        ]
        points_with_run_id = zip(accumulate(breaks, initial=0), points)
        runs = [
            [row for _, row in run]
            for _, run in groupby(points_with_run_id, key=lambda pair: pair[0])
        ]
        for run, next_run in zip(runs, [*runs[1:], None]):
            ticks = [tick for tick, _ in run]
            next_at = next_run and _tick_to_timestamp(next_run[0][0])
            expected.append(
                (
                    key,
                    run[0][1],
                    _tick_to_timestamp(ticks[0]),
                    _tick_to_timestamp(ticks[-1]),
                    next_at,
                    len(run),
                    sum(ticks),
                )
            )

    assert_same_rows(
        aggregate_runs(
            _make_sliced_df(spark, series, width),
            ["key"],
            "at",
            "value",
            {"tick": F.sum},
            max_gap,
        ),
        expected,
    )


@parametrize_slice_width
def test_running_totals(spark, width):
    series = {key: points for key, points in _make_series(range(-3, 9)).items() if key}
    expected = [
        (key, tick, total)
        for key, points in series.items()
        for (tick, _), total in zip(points, accumulate(value for _, value in points))
    ]
    totals_df = with_running_totals(
        _make_sliced_df(spark, series, width),
        ["key"],
        ["tick"],
        {"total": F.col("value")},
    )
    assert_same_rows(totals_df.select("key", "tick", "total"), expected)


@pytest.mark.parametrize(
    "keys", [[], [5], [7] * 50, [*range(300), *range(2**62, 2**62 + 300), -(2**63)]]
)
def test_ids_are_consecutive_for_any_key_distribution(spark, keys):
    rows = [(key, position) for position, key in enumerate(keys)]
    unordered_df = spark.createDataFrame(rows[::-1], "key long, place int")
    result_df, count = assign_ids(unordered_df, ["key", "place"], after=2**40)
    assert count == len(rows)
    assert_same_rows(
        result_df,
        [(*row, row_id) for row_id, row in enumerate(sorted(rows), start=2**40 + 1)],
    )


@pytest.mark.parametrize(("tolerance", "cut_every"), [(1, 7), (25, 10_000), (300, 7)])
def test_as_of_join_finds_latest_point_within_tolerance(spark, tolerance, cut_every):
    points = {tick: float(value) for tick, value in _make_series(range(99))[1]}
    probes = [(key, tick) for key in (1, 9) for tick in range(-5, max(points) + 400, 3)]
    expected = []
    for key, tick in probes:
        matched_tick = max(
            (t for t in points if key == 1 and tick - tolerance <= t <= tick),
            default=None,
        )
        expected.append(
            (
                key,
                _tick_to_timestamp(tick),
                matched_tick and _tick_to_timestamp(matched_tick),
                points.get(matched_tick),
            )
        )

    probes_df = spark.createDataFrame(
        [(key, _tick_to_timestamp(tick)) for key, tick in probes],
        "key int, at timestamp",
    )
    observations = [
        (1, _tick_to_timestamp(tick), value) for tick, value in points.items()
    ]
    observations = spark.createDataFrame(
        observations, "key int, observed_at timestamp, valor double"
    )
    boundaries = [
        _tick_to_timestamp(tick).timestamp()
        for tick in range(0, max(points), cut_every)
    ]
    assert_same_rows(
        as_of_join(probes_df, observations, "key", "at", tolerance, boundaries),
        expected,
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed facts (1/3 on one hot key, 1/6 with null keys) and a dimension missing half of the other keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 1000 END AS key"
    fact_df = spark.range(60_000).selectExpr("id", key_expr)
    return fact_df, materialize(
        spark.range(500).selectExpr("id AS key", "id * 2 AS twice")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_salted_lookup_matches_plain_join(skewed, no_broadcasts, how):
    fact_df, dim_df = skewed
    assert_same_rows(
        lookup_join(fact_df, dim_df, "key", how), fact_df.join(dim_df, "key", how)
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, skewed, no_broadcasts):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_counts = (
            lookup_join(*skewed, "key", "left")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(row["count"] for row in partition_counts) < 60_000 / 6


def test_broadcast_hint_requires_dimension_of_known_small_size(spark, skewed, capsys):
    fact_df, dim_df = skewed
    lookup_join(fact_df, dim_df, "key").explain(extended=True)
    assert "strategy=broadcast" in capsys.readouterr().out
    lookup_join(fact_df, spark.range(500).selectExpr("id AS key"), "key").explain(
        extended=True
    )
    assert "strategy=broadcast" not in capsys.readouterr().out
