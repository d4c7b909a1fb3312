"""Tests that approximate quantiles and distinct counts stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from coldframe.operators.quality import estimate_active_sensors
from coldframe.queries import history
from coldframe.queries.common_sql import READINGS, seconds
from tests.compare import run_sql


@pytest.fixture(params=["fleet", "unruly_fleet", "empty_fleet"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_quantiles(values: list[float], estimates: dict[float, float]) -> None:
    for quantile, estimate in estimates.items():
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + 0.01) * len(values) and upper_rank >= (
            quantile - 0.01
        ) * len(values)


def test_channel_quantiles(spark, data_dir):
    sql = f"""WITH {READINGS} SELECT channel, ts::DATE, list(valor::DOUBLE ORDER BY valor) FROM readings
        WHERE channel NOTNULL GROUP BY ALL"""
    exact = {
        (channel, day): values for channel, day, values in run_sql(data_dir, sql)[1]
    }
    for row in history.channel_quantiles(spark, data_dir).collect():
        values = exact.pop((row.channel, row.reading_date))
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        _assert_quantiles(values, {0.05: row.p05, 0.5: row.p50, 0.95: row.p95})
    assert not exact


def test_arrival_delay_quantiles(spark, data_dir):
    sql = f"""WITH {READINGS} SELECT estufa_id, list_sort(list({seconds("ts", "stored_at")})) FROM readings
        WHERE estufa_id NOTNULL AND stored_at NOTNULL GROUP BY estufa_id"""
    exact = dict(run_sql(data_dir, sql)[1])
    for row in history.arrival_delay_quantiles(spark, data_dir).collect():
        delays = exact.pop(row.estufa_id)
        assert (row.n, row.n_late, row.max_delay) == (
            len(delays),
            sum(delay > 30 for delay in delays),
            delays[-1],
        )
        _assert_quantiles(delays, {0.5: row.p50, 0.95: row.p95, 0.99: row.p99})
    assert not exact


def test_active_sensors(spark, data_dir):
    sql = f"""WITH {READINGS} SELECT date_trunc('hour', ts), count(*), list(DISTINCT sensor_id),
        count(DISTINCT estufa_id) FROM readings GROUP BY ALL"""
    exact = {hour: metrics for hour, *metrics in run_sql(data_dir, sql)[1]}
    rows = history.active_sensors_estimate(spark, data_dir).collect()
    assert sorted(row.hour_ts for row in rows) == sorted(exact)
    for row in rows:
        n_readings, sensors, n_greenhouses = exact[row.hour_ts]
        trailing_hours = [
            hour
            for hour in exact
            if timedelta() <= row.hour_ts - hour < timedelta(hours=24)
        ]
        expected = (
            len(sensors),
            n_greenhouses,
            len({sensor for hour in trailing_hours for sensor in exact[hour][1]}),
        )
        assert row.n_readings == n_readings
        assert (row.sensors, row.greenhouses, row.sensors_24h) == pytest.approx(
            expected, rel=0.05, abs=2
        )


def test_active_sensors_for_large_fleet_with_empty_registry(spark):
    timestamp_expr = "timestamp_seconds(id % 2 * 3600) AS timestamp_leitura"
    readings_df = spark.range(600_000).selectExpr(
        "id", "id AS sensor_id", timestamp_expr
    )
    empty_sensors_df = spark.range(0).selectExpr("id", "id AS estufa_id")
    hourly_df = estimate_active_sensors(readings_df, empty_sensors_df).orderBy(
        "hour_ts"
    )
    first, second = hourly_df.select("sensors", "greenhouses", "sensors_24h").collect()
    assert [*first, *second] == pytest.approx(
        [300_000, 0, 300_000, 300_000, 0, 600_000], rel=0.05
    )
