"""Tests for alignment, the monitoring view, and merging late readings into an aligned table."""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from coldframe.domain import CHANNELS, Grid, MonitorSettings, TrailingWindow
from coldframe.operators.monitor import fallback_window, pivot_greenhouse_cells
from coldframe.plans import alignment, dashboard, views
from coldframe.plans.registry import map_channels
from coldframe.queries import monitoring
from coldframe.queries.alignment import extract_readings_window
from coldframe.queries.common import AS_OF
from coldframe.sources.catalog import READINGS
from coldframe.sources.store import Store
from coldframe.sources.table import MissingTableError
from tests.builders import NOW, ago, make_registry, sensor_id, write_store, write_tables
from tests.compare import assert_same_rows
from tests.conftest import Stopped


def test_forward_fill_limit_counts_rows_not_time(spark, tmp_path):
    midnight = ago(hours=15)
    soil = [
        ("umid_solo", midnight + timedelta(seconds=second), value)
        for second, value in ((25, 28), (5, 40))
    ]
    air = [
        ("temp_ar", midnight + timedelta(hours=hour, seconds=30), 20 + hour)
        for hour in range(11)
    ]
    rows = (
        views.aligned(Store(spark, write_store(tmp_path, *soil, *air)))
        .orderBy("bucket_ts")
        .collect()
    )
    assert [row.umid_solo for row in rows] == [28] * 11 + [None]
    assert [row.temp_ar for row in rows] == [None, *range(20, 31)]


def test_selects_latest_reading_per_channel_by_time_then_id_without_sorting(
    spark, tmp_path
):
    sensor_a = sensor_id("luz")
    sensor_b = 999
    large_id = 2**60
    sensors = make_registry()["sensores"]
    sensors += [
        {**sensor, "id": sensor_b} for sensor in sensors if sensor["id"] == sensor_a
    ]
    measurements = [
        (large_id, sensor_a, 89, 1),
        (-large_id, sensor_b, 88, 2),
        (large_id + 1, sensor_a, 50, 3),
        (7, sensor_b, 50, 4),
    ]
    measurements += [(8, sensor_a, 20, 5), (9, sensor_b, 20, 6)]
    readings = [
        {
            "id": reading_id,
            "sensor_id": sensor,
            "timestamp_leitura": ago(seconds=age),
            "valor": value,
        }
        for reading_id, sensor, age, value in measurements
    ]
    aligned_df = views.aligned(
        Store(spark, write_store(tmp_path, sensores=sensors, leituras=readings))
    )
    assert [row.luz for row in aligned_df.orderBy("bucket_ts").collect()] == [2, 3, 6]
    plan = aligned_df._jdf.queryExecution().executedPlan().toString().splitlines()
    channel_aggregates = [
        line for line in plan if "Aggregate(" in line and "channel#" in line
    ]
    assert channel_aggregates and all(
        "HashAggregate" in line for line in channel_aggregates
    )


@pytest.mark.parametrize("grid", [Grid(1, 0), Grid(45, 3), Grid(86_400, 25)], ids=str)
def test_alignment_matches_pandas(spark, unruly_fleet, grid):
    store = Store(spark, unruly_fleet)
    long_pdf = pd.DataFrame(
        [row.asDict() for row in views.read_greenhouse_readings(store).collect()]
    )
    long_pdf["bucket"] = long_pdf.timestamp_leitura.dt.floor(f"{grid.bucket_seconds}s")
    long_pdf["valor"] = long_pdf.valor.astype(float)
    latest = (
        long_pdf.sort_values(["timestamp_leitura", "id"])
        .groupby(["estufa_id", "bucket", "channel"])
        .valor.last()
    )
    wide_pdf = latest.unstack()[list(CHANNELS)]
    if grid.fill_limit:
        wide_pdf = wide_pdf.groupby("estufa_id").ffill(limit=grid.fill_limit)
    expected = [
        (
            greenhouse,
            bucket.to_pydatetime(),
            *[None if pd.isna(value) else value for value in values],
        )
        for (greenhouse, bucket), *values in wide_pdf.itertuples()
    ]
    assert_same_rows(views.aligned(store, grid=grid), expected)


def test_window_bounds_are_inclusive(spark, tmp_path):
    timestamps = [
        ago(minutes=5, microseconds=1),
        ago(minutes=5),
        NOW,
        ago(microseconds=-1),
    ]
    data_dir = write_store(tmp_path, *[("luz", ts, 1) for ts in timestamps])
    assert sorted(
        row.id for row in extract_readings_window(spark, data_dir, minutes=5).collect()
    ) == [2, 3]


@pytest.mark.parametrize(
    ("age", "first", "chosen"),
    [
        (10, 60, [60]),
        (10, 0, [60]),
        (10, None, [60]),
        (10, 5, [360]),
        (200, 60, [360]),
        (1000, 60, [1440]),
        (2000, 60, []),
    ],
)
def test_window_widens_until_it_contains_a_reading(spark, tmp_path, age, first, chosen):
    store = Store(
        spark,
        write_store(
            tmp_path, ("bateria", ago(minutes=age), 3), ("luz", ago(minutes=-1), 1)
        ),
    )
    assert [
        row.window_minutes
        for row in views.read_monitor_frame(
            store, MonitorSettings(AS_OF, first)
        ).collect()
    ] == chosen


def test_fallback_window_handles_large_sensor_groups(spark, no_broadcasts):
    """Greenhouse 0 reported a minute ago, greenhouse 1 two hours ago, and the unregistered sensors seven hours ago."""
    age = F.expr(
        "make_dt_interval(0, 0, array(1, 120, 420)[int(id % 3)] + if(id < 3, 0, 30))"
    )
    readings_df = spark.range(9000).selectExpr("id", "id AS sensor_id", "1 AS valor")
    readings_df = readings_df.withColumn("timestamp_leitura", F.lit(AS_OF) - age)
    sensors_df = (
        spark.range(9000).selectExpr("id", "id % 3 AS estufa_id").where("estufa_id < 2")
    )
    grouped = fallback_window(
        readings_df, sensors_df, MonitorSettings(AS_OF).windows
    ).groupBy("estufa_id", "window_minutes")
    assert_same_rows(
        grouped.count(), [(0, 60, 3000), (1, 360, 3000), (None, 1440, 3000)]
    )


def test_rejects_invalid_settings():
    for build in (
        lambda: MonitorSettings(AS_OF, threshold=4),
        lambda: MonitorSettings(AS_OF, threshold=101),
        lambda: MonitorSettings(AS_OF, first_minutes=1441),
        lambda: TrailingWindow(NOW, 60),
        lambda: TrailingWindow(AS_OF, 0),
        lambda: Grid(bucket_seconds=0),
    ):
        with pytest.raises(ValueError):
            build()


def test_soil_alert_uses_configured_threshold(spark, tmp_path):
    data_dir = write_store(tmp_path, ("umid_solo", NOW, 41.25))
    alert = monitoring.soil_alert(spark, data_dir, threshold=45).first()
    assert (alert.status, alert.message) == (
        "low",
        "Soil moisture of 41.3% is below 45%: irrigate",
    )


def test_pivots_single_greenhouse_to_wide_format(spark, tmp_path):
    data_dir = write_store(
        tmp_path, ("bateria", ago(minutes=2), 3), ("luz", NOW, 80), ("co2", NOW, 400, 2)
    )
    wide_df = pivot_greenhouse_cells(
        monitoring.align_all_sensors(spark, data_dir), estufa_id=1
    )
    assert wide_df.columns == ["bucket_ts", "BATERIA-1", "luz"]
    assert wide_df.collect() == [(ago(minutes=2), 3, None), (NOW, 3, 80)]


def test_dashboard_without_model_omits_only_predictions(spark, unruly_fleet):
    store = Store(spark, unruly_fleet).branch()
    for as_of in (AS_OF - timedelta(days=1), AS_OF):
        dashboard.refresh_dashboard(
            store, MonitorSettings(as_of), store.location / "no model here"
        )
    status_df = store.read(dashboard.STATUS)
    alerts_df = monitoring.soil_alert(spark, unruly_fleet)
    assert_same_rows(status_df.select(alerts_df.columns), alerts_df)
    assert status_df.where("pred IS NOT NULL OR confidence IS NOT NULL").isEmpty()
    assert_same_rows(
        store.read(dashboard.KPIS).drop("window_minutes"),
        monitoring.kpi_summary(spark, unruly_fleet),
    )
    assert_same_rows(
        store.read(dashboard.CHARTS), monitoring.chart_series(spark, unruly_fleet)
    )
    monitor_df = views.read_monitor_frame(store, MonitorSettings(AS_OF))
    assert_same_rows(
        store.read(dashboard.LAST_ROWS).drop("row_no"),
        monitor_df.drop("window_minutes"),
    )


def _read_live_rows(store: Store):
    spec = alignment.aligned_series_spec().spec
    return store.read(spec).select(spec.columns)


def test_late_reading_pushes_later_row_past_forward_fill_limit(spark, tmp_path):
    daily = [("luz", ago(days=day), 1) for day in range(40, 0, -1)]
    data_dir = write_store(
        tmp_path, *daily, ("co2", ago(days=20), 400), ("luz", ago(days=18, hours=12), 1)
    )
    store = Store(spark, data_dir).branch()
    series = alignment.aligned_series_spec()
    readings_df = store.read(READINGS)
    series.merge(store, readings_df.where("id < 42"))
    changes_df = series.merge(store, readings_df.where("id = 42")).select(
        "bucket_ts", "change_type", "co2"
    )
    assert_same_rows(
        changes_df,
        [(ago(days=18, hours=12), "inserted", 400.0), (ago(days=10), "updated", None)],
    )
    assert_same_rows(_read_live_rows(store), views.aligned(store))


def test_interrupted_or_repeated_merge_matches_full_rebuild(
    spark, unruly_fleet, stop_before_writing
):
    store = Store(spark, unruly_fleet).branch()
    cutoff = AS_OF - timedelta(hours=1)
    alignment.refresh_aligned_table(store, until=cutoff)
    stop_before_writing("aligned")
    with pytest.raises(Stopped):
        alignment.refresh_aligned_table(store, after=cutoff)
    assert not alignment.refresh_aligned_table(store, after=cutoff).isEmpty()
    assert alignment.refresh_aligned_table(store).isEmpty()
    assert_same_rows(_read_live_rows(store), views.aligned(store))


def test_custom_type_codes_can_be_mapped_to_channels(spark, tmp_path):
    types = [
        {**row, "codigo": "LUX"} if row["codigo"] == "luz" else row
        for row in make_registry()["tipos_sensores"]
    ]
    store = Store(
        spark,
        write_store(
            tmp_path, ("luz", NOW, 80), ("co2", NOW, 400), tipos_sensores=types
        ),
    )
    assert views.aligned(store).select("luz", "co2").collect() == [(None, 400)]
    write_tables(tmp_path, channel_map=[{"codigo": "LUX", "channel": "luz"}])
    assert views.aligned(store).select("luz", "co2").collect() == [(80, 400)]


def test_incremental_refresh_matches_rebuild_without_reading_old_commits(
    spark, unruly_fleet, tmp_path
):
    full_store = Store(spark, unruly_fleet)
    store = full_store.branch(str(tmp_path), without=[READINGS])
    readings_df = full_store.read(READINGS)
    store.table(READINGS).append(readings_df.where("id % 7 <> 0"))
    with pytest.raises(MissingTableError, match="build it first"):
        alignment.refresh_aligned_table(store, after=AS_OF)
    alignment.build_aligned_table(store)
    # Corrupt the already processed files so that any attempt to read them fails.
    for path in tmp_path.glob("leituras/*/*/*.parquet"):
        path.write_bytes(b"not parquet")
    store.table(READINGS).append(readings_df.where("id % 7 = 0"))
    assert (
        not alignment.refresh_aligned_table(store)
        .where("change_type = 'updated'")
        .isEmpty()
    )
    assert alignment.refresh_aligned_table(store).isEmpty()
    assert_same_rows(_read_live_rows(store), views.aligned(full_store))


def test_channel_mapping_precedence_is_id_then_code_then_type(spark, tmp_path):
    data_dir = write_store(
        tmp_path, ("bateria", NOW, 3), ("luz", NOW, 80), ("co2", NOW, 400)
    )
    mappings = {
        "by_id": {107: "temp_ar"},
        "by_code": {"bateria-1": "umid_ar", " luz-1": "temp_solo"},
    }
    coverage_df = monitoring.channel_coverage(spark, data_dir, **mappings).where(
        "estufa_id = 1 AND state <> 'never_reported'"
    )
    assert dict(coverage_df.select("channel", "state").collect()) == {
        "temp_ar": "ok",
        "temp_solo": "ok",
        "luz": "no_sensor",
        "co2": "ok",
    }
    map_channels(Store(spark, data_dir), **mappings)
    assert views.aligned(Store(spark, data_dir)).select(*CHANNELS).collect() == [
        (3, None, 80, None, None, 400)
    ]
    with pytest.raises(ValueError, match="unknown channels"):
        map_channels(Store(spark, data_dir), {107: "wind"})


def test_warns_when_no_sensor_maps_to_a_channel(spark, tmp_path, caplog):
    types = [
        {**row, "codigo": row["codigo"].upper()}
        for row in make_registry()["tipos_sensores"]
    ]
    store = Store(spark, write_store(tmp_path, ("luz", NOW, 80), tipos_sensores=types))
    assert alignment.build_aligned_table(store).isEmpty()
    assert "no sensor feeds any of the channels" in caplog.text


def test_refresh_detects_readings_added_to_export(spark, tmp_path):
    store = Store(spark, write_store(tmp_path, ("luz", ago(minutes=1), 80)))
    alignment.build_aligned_table(store)
    write_store(tmp_path, ("luz", ago(minutes=1), 80), ("co2", NOW, 400))
    changes_df = alignment.refresh_aligned_table(store)
    assert changes_df.select("bucket_ts", "change_type", "luz", "co2").collect() == [
        (NOW, "inserted", 80, 400)
    ]
