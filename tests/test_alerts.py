"""Tests for alerts on sensor-type valid ranges and crop ranges."""

from __future__ import annotations

import re
from datetime import datetime
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from coldframe.plans import alerts
from coldframe.sources.catalog import ALERTS, READINGS
from coldframe.sources.store import Store, read_input
from tests.builders import (
    TYPE_IDS,
    ago,
    readings,
    make_registry,
    write_store,
    write_file,
)
from tests.compare import assert_same_rows


@pytest.fixture
def steps_above_readings(monkeypatch):
    """Capture the physical operators downstream of each readings scan in a Parquet write, one operator per line."""
    original_write = DataFrameWriter.parquet
    captured_plans = []

    def capture_plan_and_write(writer, path):
        lines = writer._df._jdf.queryExecution().executedPlan().toString().splitlines()
        depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
        for scan_idx in [
            i for i, line in enumerate(lines) if re.search(r"FileScan.*\bvalor#", line)
        ]:
            ancestors = [
                lines[idx]
                for idx in range(scan_idx)
                if depths[idx] < min(depths[idx + 1 : scan_idx + 1])
            ]
            captured_plans.append("\n".join(reversed(ancestors)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


def test_hourly_rate_limit_applies_across_runs(spark, tmp_path):
    store = Store(
        spark,
        write_store(
            tmp_path, *[("co2", ago(minutes=minute), -1) for minute in range(1, 9)]
        ),
    )
    assert alerts.raise_range_alerts(store).count() == 8
    assert alerts.raise_range_alerts(store).isEmpty()

    late_rows = readings(
        *[("co2", ago(minutes=minute), 5000) for minute in (30, 40, 50, 61)],
        first_id=20,
    )
    store.table(READINGS).append(
        read_input(spark, write_file(tmp_path / "late", READINGS, late_rows), READINGS)
    )
    alerts_df = alerts.raise_range_alerts(store).select(
        "id", "leitura_id", "side", "n_suppressed", "resolvido"
    )
    assert_same_rows(
        alerts_df,
        [
            (9, 21, "above", 1, "N"),
            (10, 22, "above", 1, "N"),
            (11, 23, "above", 0, "N"),
        ],
    )
    assert store.read(ALERTS).count() == 11


def _make_crop_range(
    range_id: int, low: float, high: float, **overrides: object
) -> dict:
    bounds = {
        "valor_min_ideal": low,
        "valor_max_ideal": high,
        "valor_min_critico": low - 10,
    }
    return {
        "id": range_id,
        "tipo_cultura": " Tomate",
        "tipo_sensor_id": TYPE_IDS["temp_ar"],
        **bounds,
        **overrides,
    }


def test_crop_alerts_track_start_severity_and_resolution(spark, tmp_path):
    rng, minute, measurements = Random(2), 9000, []
    for _ in range(60):
        level = rng.choice([5, 15, 20, 25, 30, 45])
        for _ in range(rng.randint(1, 8)):
            minute -= rng.choice([1, 1, 2, 50])
            measurements.append(
                ("temp_ar", ago(minutes=minute), level + rng.choice([0, 0, 1]))
            )
    duplicates = [("temp_ar", ts, 99) for _, ts, _ in measurements[::7]]
    data_dir = write_store(
        tmp_path,
        *duplicates,
        *measurements,
        ("luz", ago(), -50),
        parametros_culturas=[_make_crop_range(1, 20, 30)],
    )

    def classify_reading(reading: tuple) -> str | None:
        return "below" if reading[2] < 20 else "above" if reading[2] > 30 else None

    runs = [
        (side, list(rows)) for side, rows in groupby(measurements, key=classify_reading)
    ]
    expected = []
    for (side, rows), (_, next_rows) in zip(runs, [*runs[1:], (None, None)]):
        worst = (min if side == "below" else max)(value for *_, value in rows)
        resolution = (next_rows[0][1], "Y") if next_rows else (None, "N")
        if side:
            expected.append(
                (
                    rows[0][1],
                    side,
                    "critical" if worst < 10 else "warning",
                    worst,
                    len(rows),
                    *resolution,
                )
            )

    alerts_df = alerts.refresh_crop_alerts(Store(spark, data_dir))
    alert_columns = [
        "timestamp_alerta",
        "side",
        "severidade",
        "int(worst_value)",
        "n_readings",
    ]
    assert_same_rows(
        alerts_df.selectExpr(*alert_columns, "timestamp_resolucao", "resolvido"),
        expected,
    )


def test_applies_most_specific_range_for_local_period_and_season(spark, tmp_path):
    south, north = make_registry()["estufas"]
    greenhouses = [
        {**south, "latitude": -23, "longitude": -45},
        {**north, "latitude": 52, "longitude": 0},
    ]
    ranges = [
        _make_crop_range(1, 15, 40),
        _make_crop_range(2, 12, 40, periodo="Noite"),
        _make_crop_range(3, 13, 40, estacao="verão"),
        _make_crop_range(4, 14, 40, periodo="dia", estacao="inverno"),
        _make_crop_range(5, 11, 40, periodo=" "),
        _make_crop_range(6, 50, 40),
        _make_crop_range(7, 16, 40, periodo="tarde"),
    ]
    cases = [
        (1, datetime(2025, 4, 1, 9), 11),
        (1, datetime(2025, 4, 2, 8, 58), 12),
        (1, datetime(2024, 12, 1, 3), 13),
        (1, datetime(2025, 6, 1, 20, 58), 14),
        (2, datetime(2025, 6, 1, 12), 13),
        (2, datetime(2025, 2, 28, 12), 14),
    ]
    too_cold = [("temp_ar", ts, 8, greenhouse) for greenhouse, ts, _ in cases]
    recovered = [
        ("temp_ar", ts.replace(minute=59), 25, greenhouse)
        for greenhouse, ts, _ in cases
    ]
    store = Store(
        spark,
        write_store(
            tmp_path,
            *too_cold,
            *recovered,
            estufas=greenhouses,
            parametros_culturas=ranges,
        ),
    )
    alerts_df = alerts.refresh_crop_alerts(store)
    assert_same_rows(
        alerts_df.selectExpr(
            "estufa_id", "timestamp_alerta", "int(valor_esperado_min)"
        ),
        cases,
    )


def test_reading_without_applicable_range_does_not_resolve_alert(spark, tmp_path):
    measurements = [
        ("temp_ar", ago(hours=hours), value)
        for hours, value in ((25, 5), (14, 25), (2, 6))
    ]
    store = Store(
        spark,
        write_store(
            tmp_path,
            *measurements,
            parametros_culturas=[_make_crop_range(1, 20, 30, periodo="dia")],
        ),
    )
    assert alerts.refresh_crop_alerts(store).select(
        "leitura_id", "n_readings", "resolvido"
    ).collect() == [(1, 2, "N")]


def test_alert_logging_for_flapping_sensor_is_rate_limited_and_idempotent(
    spark, tmp_path
):
    measurements = [
        ("temp_ar", ago(minutes=50 - minute), 25 if minute % 2 else 5)
        for minute in range(24)
    ]
    store = Store(
        spark,
        write_store(
            tmp_path, *measurements, parametros_culturas=[_make_crop_range(1, 20, 30)]
        ),
    )
    assert_same_rows(
        alerts.refresh_crop_alerts(store).filter("suppressed").select("leitura_id"),
        [(21,), (23,)],
    )
    assert [alerts.log_crop_alerts(store).count() for _ in range(2)] == [10, 0]


def test_readings_of_in_range_sensors_are_not_shuffled_for_large_registry_join(
    spark, tmp_path, no_broadcasts, steps_above_readings
):
    values = [
        ("co2", -1),
        ("co2", 5),
        ("luz", 2001),
        ("luz", 2000),
        ("temp_ar", 0),
        ("temp_ar", 2000),
    ]
    store = Store(
        spark,
        write_store(tmp_path, *[(channel, ago(), value) for channel, value in values]),
    )
    assert_same_rows(
        alerts.raise_range_alerts(store).select("leitura_id", "side"),
        [(1, "below"), (3, "above")],
    )
    first_stages = [
        plan.partition("Exchange hashpartitioning")[0] for plan in steps_above_readings
    ]
    assert first_stages and all(
        re.search(r"Aggregate\(keys=\[sensor_id|_slot", stage) for stage in first_stages
    )


def test_readings_are_shuffled_once_before_aggregation_into_runs(
    spark, tmp_path, steps_above_readings
):
    measurements = [
        ("temp_ar", ago(hours=hours), value)
        for hours, value in ((50, 5), (30, 6), (2, 25))
    ]
    data_dir = write_store(
        tmp_path,
        *measurements,
        **make_registry(range(1, 2000)),
        parametros_culturas=[_make_crop_range(1, 20, 30)],
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        alerts_df = alerts.refresh_crop_alerts(Store(spark, data_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert alerts_df.select("leitura_id", "n_readings", "resolvido").collect() == [
        (1, 2, "Y")
    ]
    (plan,) = steps_above_readings
    assert (
        plan[: plan.index("partial_min(started_at")].count("Exchange hashpartitioning")
        == 1
    )


def test_runs_of_skewed_sensor_are_merged_across_time_slices(
    spark, tmp_path, no_broadcasts
):
    dense = [
        ("temp_ar", ago(seconds=6000 - i), [15, 25, 35][i // 700 % 3] + i % 3)
        for i in range(6000)
    ]
    duplicates = [("temp_ar", ts, 99) for _, ts, _ in dense[::5]]
    sparse = [
        ("temp_ar", ago(days=days), value, 2) for days, value in ((9, 12), (5, 3))
    ]
    data_dir = write_store(
        tmp_path,
        *duplicates,
        *dense,
        *sparse,
        parametros_culturas=[_make_crop_range(1, 20, 30)],
    )
    expected = [(len(duplicates) + len(dense) + 1, 12, 3, 2, None)]
    for start, worst in (
        (0, 15),
        (1400, 37),
        (2100, 15),
        (3500, 37),
        (4200, 15),
        (5600, 37),
    ):
        resolved_at = dense[start + 700][1] if start + 700 < len(dense) else None
        expected.append(
            (
                len(duplicates) + start + 1,
                dense[start][2],
                worst,
                len(dense[start : start + 700]),
                resolved_at,
            )
        )

    alerts_df = alerts.refresh_crop_alerts(Store(spark, data_dir))
    alert_columns = [
        "leitura_id",
        "int(valor_lido)",
        "int(worst_value)",
        "n_readings",
        "timestamp_resolucao",
    ]
    assert_same_rows(alerts_df.selectExpr(*alert_columns), expected)
