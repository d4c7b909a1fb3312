"""Tests for data quality queries against hand-computed results."""

from __future__ import annotations

from coldframe.queries import history
from tests.builders import NOW, ago, write_store


def test_duplicate_readings_reports_counts_and_value_spread(spark, tmp_path):
    values_by_age = {0: [5], 1: [5, 5, 5], 2: [5, 7], 3: [7, 5, 7], 4: [9, 5, 7, 5]}
    readings = [
        ("luz", ago(seconds=age), value)
        for age, values in values_by_age.items()
        for value in values
    ]
    duplicates = history.duplicate_readings(
        spark, write_store(tmp_path, *readings)
    ).orderBy("kept_id")
    stats = duplicates.select("n_rows", "n_values", "kept_valor", "spread").collect()
    assert stats == [(3, 1, 5, 0), (2, 2, 7, 2), (3, 2, 7, 2), (4, 3, 5, 4)]


def test_outage_requires_gap_strictly_longer_than_ten_intervals(spark, tmp_path):
    times = [
        ago(minutes=41, microseconds=1),
        ago(minutes=31),
        ago(minutes=21),
        ago(minutes=11),
        ago(minutes=-1),
    ]
    data_dir = write_store(
        tmp_path, *[("luz", ts, 1) for ts in times], ("co2", NOW, 400)
    )
    outages = (
        history.sensor_outages(spark, data_dir)
        .orderBy("last_seen")
        .drop("sensor_id", "estufa_id")
    )
    assert outages.collect() == [
        (times[0], times[1], 600.000001),
        (times[3], None, 660),
    ]
