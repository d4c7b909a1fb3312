"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from coldframe.plans import views
from coldframe.queries.index import find_query
from coldframe.sources.store import Store


@pytest.fixture
def plan(spark, small_fleet, capsys):
    def explain(name: str) -> str:
        find_query(name)(spark, small_fleet).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_time_filter_and_projection_are_pushed_down(plan):
    (scan,) = [
        node for node in plan("soil_alert").split("\n\n") if "leituras.parquet" in node
    ]
    assert (
        "GreaterThanOrEqual(timestamp_leitura," in scan
        and "LessThanOrEqual(timestamp_leitura," in scan
    )
    assert (
        "ReadSchema: struct<id:bigint,sensor_id:bigint,valor:decimal(10,4),timestamp_leitura:timestamp>"
        in scan
    )


@pytest.mark.parametrize(
    "name", ["assemble_cycles", "bucket_last", "latest_per_sensor"]
)
def test_one_scan_and_one_shuffle(plan, no_broadcasts, name):
    assert (
        plan(name).count("Arguments: hashpartitioning")
        == plan(name).count("ReadSchema")
        == 1
    )


def _get_readings_scan_stages(df: DataFrame) -> list[str]:
    """Return the operators between each readings scan and its first downstream shuffle."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    stages = []
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for scan_index in [
        i
        for i, line in enumerate(lines)
        if "FileScan" in line and "leituras.parquet" in line
    ]:
        ancestors = [
            lines[i]
            for i in range(scan_index)
            if depths[i] < min(depths[i + 1 : scan_index + 1])
        ]
        stages.append("\n".join(ancestors).rpartition("Exchange hashpartitioning")[2])
    return stages


@pytest.mark.parametrize(
    "name",
    [
        "soil_alert",
        "training_set",
        "latest_snapshot",
        "dry_soil_episodes",
        "fill_audit",
        "channel_coverage",
    ],
)
def test_readings_are_aggregated_before_joining_large_registry(
    spark, small_fleet, no_broadcasts, name
):
    (stage,) = _get_readings_scan_stages(find_query(name)(spark, small_fleet))
    assert re.search(r"Aggregate\(keys?=\[sensor_id", stage)


def test_full_history_is_aggregated_before_first_shuffle(
    spark, small_fleet, no_broadcasts
):
    (stage,) = _get_readings_scan_stages(views.aligned(Store(spark, small_fleet)))
    assert "HashAggregate(keys=[sensor_id" in stage


@pytest.mark.parametrize(
    "name", ["soil_alert", "fallback_window", "duplicate_readings"]
)
def test_readings_are_filtered_before_shuffle(spark, small_fleet, no_broadcasts, name):
    (stage,) = _get_readings_scan_stages(find_query(name)(spark, small_fleet))
    assert "_slot" in stage


def test_data_freshness_does_not_rescan_readings(spark, small_fleet, plan):
    assert "leituras.parquet" not in plan("data_freshness")


@pytest.mark.parametrize(
    "name", ["fill_audit", "dry_soil_episodes", "sensor_outages", "actuator_runs"]
)
def test_window_partitions_do_not_span_full_history(plan, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe", plan(name)
    )
    assert windows and all(
        "_slice#" in window or "_group#" in window for window in windows
    )


def test_top_n_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("irrigation_priority"))


@pytest.mark.parametrize(
    "name", ["validate_readings", "parse_feature_payloads", "confusion_matrix"]
)
def test_json_is_parsed_once(plan, name):
    assert plan(name).count("parseJson") == 1
